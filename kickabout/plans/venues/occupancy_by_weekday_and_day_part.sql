WITH past AS (
    SELECT start_time, max_players,
        (SELECT count(*) FROM matches_players WHERE match_id = o.id) AS taken
    FROM match_offer o JOIN stadiums s ON s.id = stadium_id
    WHERE start_time <= TIMESTAMP '2024-06-15 18:00:00' AND max_players > 0
)
SELECT (isodow(start_time) - 1)::INT AS weekday,
    ['night', 'morning', 'day', 'evening'][hour(start_time) // 6 + 1] AS day_part,
    count(*) AS offers, sum(taken)::BIGINT AS booked, sum(max_players)::BIGINT AS capacity,
    count(*) FILTER (taken >= max_players) AS full_offers,
    sum(taken) / sum(max_players) AS occupancy
FROM past GROUP BY ALL
