WITH counts AS (
    SELECT player_id, count(*) AS times
    FROM matches_players JOIN match_offer ON id = match_id
    WHERE start_time BETWEEN TIMESTAMP '2024-06-01 18:00:00' AND TIMESTAMP '2024-06-15 18:00:00'
    GROUP BY player_id
)
SELECT player_id, lastname, times, rank() OVER (ORDER BY times DESC) AS position
FROM counts LEFT JOIN players ON id = player_id
