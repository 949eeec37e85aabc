WITH friends AS (
    SELECT initiator_user_id AS user_id, target_user_id AS friend_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
    UNION
    SELECT target_user_id, initiator_user_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
)
SELECT user_id, count(*) AS total_messages
FROM friends JOIN messages ON user_id = if(from_user_id = 1, to_user_id, from_user_id)
WHERE friend_id = 1 AND 1 IN (from_user_id, to_user_id)
GROUP BY user_id ORDER BY total_messages DESC, user_id LIMIT 1
