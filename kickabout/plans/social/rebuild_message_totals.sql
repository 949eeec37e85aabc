SELECT user_id, count(DISTINCT side) AS staged_rows, count(*) AS total_messages
FROM (
    SELECT from_user_id AS user_id, 'sent' AS side FROM messages
    UNION ALL
    SELECT to_user_id, 'received' FROM messages)
WHERE user_id IS NOT NULL
GROUP BY user_id
