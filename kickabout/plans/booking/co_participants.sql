WITH theirs AS (
    SELECT DISTINCT match_id FROM matches_players JOIN match_offer ON id = match_id
    WHERE player_id = 17
        AND start_time BETWEEN TIMESTAMP '2024-05-25 18:00:00' AND TIMESTAMP '2024-06-15 18:00:00'
)
SELECT player_id, count(*) AS times,
    row_number() OVER (ORDER BY count(*) DESC, player_id)::INT AS position
FROM matches_players JOIN theirs USING (match_id)
GROUP BY player_id
QUALIFY position <= 10
