SELECT o.id AS match_id, stadium_id, start_time, coalesce(o.places, max_players)::INT AS places,
    CASE WHEN stadium_id IS NOT NULL AND s.id IS NULL THEN 'unknown_stadium'
        WHEN coalesce(o.places, max_players) NOT BETWEEN 0 AND 255 THEN 'bad_places'
        ELSE 'published' END AS status
FROM match_offer o LEFT JOIN stadiums s ON s.id = stadium_id
