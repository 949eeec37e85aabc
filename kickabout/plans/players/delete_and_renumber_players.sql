WITH children AS (
    SELECT 'player_profiles' AS table_name, player_id AS id, NULL::BIGINT AS match_id
    FROM player_profiles
    UNION ALL
    SELECT 'matches_players', player_id, match_id FROM matches_players
),
new_ids AS (
    SELECT id, row_number() OVER (ORDER BY id)
        + (SELECT max(id) FROM (SELECT id FROM players UNION SELECT id FROM children)) AS new_id
    FROM players WHERE id IN (SELECT id FROM children)
)
SELECT table_name, id AS old_player_id, coalesce(new_id, id) AS player_id, match_id
FROM children LEFT JOIN new_ids USING (id)
UNION ALL
SELECT 'players', id, new_id, NULL FROM new_ids
