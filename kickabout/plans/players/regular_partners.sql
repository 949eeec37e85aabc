WITH played AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS matches
    FROM (SELECT DISTINCT match_id, player_id FROM matches_players)
    QUALIFY matches >= 5
)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_matches,
    count(*) / (a.matches + b.matches - count(*)) AS similarity
FROM played a JOIN played b ON a.match_id = b.match_id AND a.player_id < b.player_id
GROUP BY a.player_id, b.player_id, a.matches, b.matches
HAVING similarity >= 0.5
