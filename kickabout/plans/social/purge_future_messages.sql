SELECT * FROM messages WHERE created_at IS NULL OR created_at <= TIMESTAMP '2024-06-15 00:00:00'
