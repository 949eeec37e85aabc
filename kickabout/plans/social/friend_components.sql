WITH RECURSIVE friends AS (
    SELECT initiator_user_id AS user_id, target_user_id AS friend_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
    UNION
    SELECT target_user_id, initiator_user_id
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
),
networks (player_id, network_id) USING KEY (player_id) AS (
    SELECT id, id FROM players
    UNION ALL
    SELECT known.player_id, min(changed.network_id)
    FROM networks changed
    JOIN friends ON user_id = changed.player_id
    JOIN recurring.networks known ON known.player_id = friend_id
    WHERE changed.network_id < known.network_id
    GROUP BY known.player_id
)
SELECT player_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size FROM networks
