WITH approved AS (FROM friend_requests WHERE status = 'approved'),
ends AS (
    SELECT from_user_id AS user_id, to_user_id AS other FROM messages
    UNION ALL
    SELECT to_user_id, from_user_id FROM messages
)
SELECT user_id, count(*) AS total_messages, rank() OVER (ORDER BY count(*) DESC) AS position
FROM ends
WHERE EXISTS (FROM approved WHERE initiator_user_id = user_id AND target_user_id = 1)
    OR (other = 1
        AND EXISTS (FROM approved WHERE initiator_user_id = 1 AND target_user_id = user_id))
GROUP BY user_id
