WITH daily AS (
    SELECT player_id, start_time::DATE AS day, count(*) AS bookings
    FROM matches_players JOIN match_offer ON id = match_id GROUP BY ALL
)
SELECT d.player_id, d.day, d.bookings, sum(e.bookings)::BIGINT AS bookings_14d
FROM daily d JOIN daily e ON e.player_id = d.player_id AND e.day BETWEEN d.day - 13 AND d.day
GROUP BY ALL
