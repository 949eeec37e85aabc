WITH played AS (
    SELECT DISTINCT match_id, player_id, start_time
    FROM matches_players JOIN match_offer ON id = match_id
    WHERE start_time <= TIMESTAMP '2024-06-15 18:00:00'
),
pairs AS (
    SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_matches,
        max(a.start_time) AS last_shared
    FROM played a JOIN played b ON a.match_id = b.match_id AND a.player_id < b.player_id
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT * FROM pairs
ANTI JOIN friend_requests f ON f.initiator_user_id = player_a AND f.target_user_id = player_b
ANTI JOIN friend_requests g ON g.initiator_user_id = player_b AND g.target_user_id = player_a
