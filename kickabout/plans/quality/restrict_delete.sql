SELECT *, count(*) AS blocking_rows FROM (
    SELECT 'players', id FROM players JOIN player_profiles ON player_id = id
    UNION ALL
    SELECT 'stadiums', id FROM stadiums JOIN tariffs ON stadium_id = id
    UNION ALL
    SELECT 'stadiums', s.id FROM stadiums s JOIN match_offer ON stadium_id = s.id
    UNION ALL
    SELECT 'match_offer', o.id FROM match_offer o JOIN media ON match_id = o.id
) children (parent_table, parent_id)
GROUP BY ALL
