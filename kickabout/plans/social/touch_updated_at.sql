SELECT id, tidy AS filename,
    if(tidy <> m.filename, TIMESTAMP '2024-06-15 18:00:00', updated_at) AS updated_at
FROM (
    SELECT *, translate(
        trim(filename, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM media) m
