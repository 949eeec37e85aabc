WITH busy AS (
    SELECT stadium_id, start_time::DATE AS day, count(DISTINCT id) AS offers,
        count(match_id) AS bookings
    FROM match_offer LEFT JOIN matches_players ON match_id = id
    WHERE stadium_id IN (SELECT id FROM stadiums)
    GROUP BY ALL
),
days AS (
    SELECT stadium_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM busy GROUP BY stadium_id
)
SELECT stadium_id, day, coalesce(busy.offers, 0) AS offers, coalesce(bookings, 0) AS bookings,
    (busy.offers IS NOT NULL)::INT AS day_matched
FROM days LEFT JOIN busy USING (stadium_id, day)
