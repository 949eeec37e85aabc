SELECT o.id AS match_id, max_players::INT AS capacity, count(b.match_id) AS booked,
    max_players - count(b.match_id) AS places_left
FROM match_offer o
LEFT JOIN stadiums s ON s.id = stadium_id
LEFT JOIN matches_players b ON b.match_id = o.id
GROUP BY o.id, max_players
