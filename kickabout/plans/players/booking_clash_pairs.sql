WITH held AS (
    SELECT DISTINCT player_id, match_id, start_time
    FROM matches_players JOIN match_offer ON id = match_id
)
SELECT a.player_id, a.start_time AS first_start, b.start_time AS second_start,
    count(*) AS match_pairs
FROM held a JOIN held b ON a.player_id = b.player_id
    AND b.start_time BETWEEN a.start_time AND a.start_time + INTERVAL 4 HOUR
WHERE a.start_time < b.start_time OR a.match_id < b.match_id
GROUP BY ALL
