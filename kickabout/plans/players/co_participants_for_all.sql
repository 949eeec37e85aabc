WITH recent AS (
    SELECT DISTINCT match_id, player_id FROM matches_players JOIN match_offer ON id = match_id
    WHERE start_time BETWEEN TIMESTAMP '2024-05-25 18:00:00' AND TIMESTAMP '2024-06-15 18:00:00'
)
SELECT a.player_id, b.player_id AS partner_id, count(*) AS shared_matches,
    row_number() OVER (PARTITION BY a.player_id ORDER BY count(*) DESC, b.player_id)::INT
        AS position
FROM recent a JOIN recent b ON a.match_id = b.match_id AND a.player_id <> b.player_id
GROUP BY a.player_id, b.player_id
QUALIFY position <= 10
