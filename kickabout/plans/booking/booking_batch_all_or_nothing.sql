WITH batch AS (
    SELECT seq, match_id, player_id, start_time, max_players
    FROM (SELECT DISTINCT seq, match_id, player_id FROM booking_requests WHERE op = 'book')
    LEFT JOIN match_offer o ON o.id = match_id
    LEFT JOIN stadiums s ON s.id = stadium_id
),
everything AS (
    SELECT match_id, player_id, start_time FROM batch
    UNION ALL
    SELECT match_id, player_id, start_time FROM matches_players JOIN match_offer ON id = match_id
),
times AS (SELECT player_id, start_time, count(*) AS n FROM everything GROUP BY ALL),
checked AS (
    SELECT start_time IS NULL AS is_unknown,
        coalesce((SELECT sum(n) FROM times e WHERE e.player_id = b.player_id AND e.start_time
            BETWEEN b.start_time - INTERVAL 4 HOUR AND b.start_time + INTERVAL 4 HOUR) > 1,
            false) AS clashes,
        coalesce((SELECT count(*) FROM everything e WHERE e.match_id = b.match_id) > max_players,
            false) AS is_over
    FROM batch b
),
totals AS (
    SELECT count(*) AS batch_rows, count(*) FILTER (is_unknown) AS unknown_match,
        count(*) FILTER (clashes) AS clashing, count(*) FILTER (is_over) AS over_capacity,
        count(*) FILTER (NOT (is_unknown OR clashes OR is_over)) AS clean,
        (SELECT count(*) FROM matches_players) AS stored
    FROM checked
)
SELECT 1 AS attempt, batch_rows, unknown_match, clashing, over_capacity,
    clean = batch_rows AS committed, stored + if(clean = batch_rows, clean, 0) AS table_rows
FROM totals
UNION ALL
SELECT 2, clean, 0, 0, 0, true, stored + clean FROM totals
