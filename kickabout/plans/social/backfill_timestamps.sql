SELECT id, coalesce(created_at, TIMESTAMP '2024-06-15 18:00:00') AS created_at,
    coalesce(updated_at, TIMESTAMP '2024-06-15 18:00:00') AS updated_at
FROM media
