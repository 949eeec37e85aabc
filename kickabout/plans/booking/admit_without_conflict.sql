WITH RECURSIVE books AS (
    SELECT seq, player_id, match_id, start_time, stadium_id,
        row_number() OVER (PARTITION BY player_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT seq, player_id, match_id FROM booking_requests WHERE op = 'book')
    JOIN match_offer ON id = match_id
),
held AS (
    SELECT player_id, list(DISTINCT start_time) AS times
    FROM matches_players JOIN match_offer ON id = match_id GROUP BY player_id
),
walk AS (
    SELECT player_id, 0::BIGINT AS turn, coalesce(times, []) AS times, false AS passed
    FROM (SELECT DISTINCT player_id FROM books) LEFT JOIN held USING (player_id)
    UNION ALL
    SELECT player_id, turn, if(passed, list_append(times, start_time), times), passed
    FROM (
        SELECT b.player_id, b.turn, w.times, b.start_time,
            len(list_filter(w.times, lambda t:
                t BETWEEN b.start_time - INTERVAL 4 HOUR AND b.start_time + INTERVAL 4 HOUR
            )) = 0 AS passed
        FROM walk w JOIN books b ON b.player_id = w.player_id AND b.turn = w.turn + 1)
)
SELECT seq, player_id, match_id, passed AS accepted FROM books JOIN walk USING (player_id, turn)
