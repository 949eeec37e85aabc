WITH coming AS (
    SELECT o.id AS match_id, start_time, address
    FROM match_offer o LEFT JOIN stadiums s ON s.id = stadium_id
    WHERE start_time > TIMESTAMP '2024-06-15 18:00:00'
)
SELECT start_time, address, firstname, lastname
FROM coming JOIN matches_players USING (match_id) LEFT JOIN players ON id = player_id
