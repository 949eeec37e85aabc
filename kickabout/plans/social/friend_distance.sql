WITH RECURSIVE friends AS (
    SELECT initiator_user_id AS user_id, target_user_id AS friend_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
    UNION
    SELECT target_user_id, initiator_user_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
),
reached (user_id, hops) USING KEY (user_id) AS (
    SELECT 1::BIGINT, 0
    UNION ALL
    SELECT DISTINCT friend_id, hops + 1 FROM reached JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached)
)
SELECT user_id, hops FROM reached
