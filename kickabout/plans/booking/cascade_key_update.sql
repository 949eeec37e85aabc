WITH renumbered AS (
    SELECT id,
        (SELECT max(id) FROM match_offer) + row_number() OVER (ORDER BY start_time, id) AS new_id
    FROM match_offer WHERE id NOT IN (SELECT match_id FROM media)
)
SELECT b.match_id AS old_match_id, coalesce(new_id, b.match_id) AS match_id, player_id
FROM matches_players b LEFT JOIN renumbered ON id = b.match_id
