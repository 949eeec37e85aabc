SELECT o.id AS match_id, places::BIGINT AS stored_places,
    max_players - count(b.match_id) AS counted_places
FROM match_offer o
JOIN stadiums s ON s.id = stadium_id
LEFT JOIN matches_players b ON b.match_id = o.id
GROUP BY o.id, places, max_players
HAVING coalesce(stored_places, max_players) <> counted_places
