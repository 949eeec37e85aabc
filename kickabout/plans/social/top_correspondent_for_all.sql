WITH friends AS (
    SELECT initiator_user_id AS user_id, target_user_id AS friend_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
    UNION
    SELECT target_user_id, initiator_user_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
),
ends AS (
    SELECT from_user_id AS user_id, to_user_id AS friend_id, true AS outgoing FROM messages
    UNION ALL
    SELECT to_user_id, from_user_id, false FROM messages
)
SELECT user_id, friend_id, count(*) FILTER (outgoing) AS sent,
    count(*) FILTER (NOT outgoing) AS received, count(*) AS total_messages
FROM ends JOIN friends USING (user_id, friend_id)
GROUP BY user_id, friend_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, friend_id) = 1
