SELECT seq, r.match_id, player_id,
    max_players IS NULL OR coalesce(booked, 0)
        + row_number() OVER (PARTITION BY r.match_id ORDER BY seq) <= max_players AS accepted
FROM (SELECT DISTINCT seq, match_id, player_id FROM booking_requests WHERE op = 'book') r
JOIN match_offer o ON o.id = r.match_id
LEFT JOIN stadiums s ON s.id = stadium_id
LEFT JOIN (SELECT match_id, count(*) AS booked FROM matches_players GROUP BY match_id) b
    ON b.match_id = o.id
