WITH archived AS (
    SELECT o.id, start_time, address
    FROM match_offer o LEFT JOIN stadiums s ON s.id = stadium_id
    WHERE start_time < TIMESTAMP '2024-06-15 18:00:00' - INTERVAL 28 DAY
        AND o.id NOT IN (SELECT match_id FROM media)
)
SELECT start_time AS match_time, address AS stad_addr, firstname AS player_name, p.id AS player_id
FROM archived
JOIN matches_players b ON b.match_id = archived.id
LEFT JOIN players p ON p.id = b.player_id
