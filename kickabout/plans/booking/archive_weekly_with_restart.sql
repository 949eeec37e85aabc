WITH runs AS (
    SELECT TIMESTAMP '2024-06-15 18:00:00' - INTERVAL (weeks_back) WEEK AS run_at,
        weeks_back = 3 AS is_first
    FROM range(4) weeks (weeks_back)
),
offers AS (
    SELECT start_time, id IN (SELECT match_id FROM media) AS blocked,
        (SELECT count(*) FROM matches_players WHERE match_id = id) AS booked
    FROM match_offer
)
SELECT run_at,
    count(*) FILTER (NOT blocked AND (is_first OR start_time >= run_at - INTERVAL 35 DAY))
        AS offers_archived,
    count(*) FILTER (blocked) AS offers_blocked,
    coalesce(sum(booked) FILTER (NOT blocked), 0)::BIGINT AS history_rows,
    (SELECT count(*) FROM match_offer) - count(*) FILTER (NOT blocked) AS offers_left,
    (SELECT count(*) FROM matches_players) - history_rows AS bookings_left
FROM runs LEFT JOIN offers ON start_time < run_at - INTERVAL 28 DAY
GROUP BY run_at
