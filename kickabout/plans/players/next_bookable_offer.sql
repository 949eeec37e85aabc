WITH own AS (
    SELECT DISTINCT player_id, stadium_id, start_time
    FROM matches_players JOIN match_offer ON id = match_id
),
coming AS (
    SELECT o.id AS match_id, stadium_id, start_time,
        max_players - (SELECT count(*) FROM matches_players b WHERE b.match_id = o.id)
            AS places_left
    FROM match_offer o JOIN stadiums s ON s.id = stadium_id
    WHERE start_time BETWEEN TIMESTAMP '2024-06-15 18:00:00' AND TIMESTAMP '2024-06-25 18:00:00'
)
SELECT player_id, match_id, stadium_id, start_time, places_left
FROM (SELECT DISTINCT player_id, stadium_id FROM own) familiar JOIN coming USING (stadium_id)
WHERE places_left > 0 AND NOT EXISTS (
    FROM own WHERE own.player_id = familiar.player_id AND own.start_time
        BETWEEN coming.start_time - INTERVAL 4 HOUR AND coming.start_time + INTERVAL 4 HOUR)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY start_time, match_id) = 1
