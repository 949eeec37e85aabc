SELECT id AS match_id, start_time, price
FROM match_offer o LEFT JOIN tariffs t ON t.stadium_id = o.stadium_id
    AND hour(start_time) * 3600 + second(start_time) * 61 BETWEEN tarif_starts AND tarif_ends
WHERE start_time BETWEEN TIMESTAMP '2024-06-15 18:00:00' AND TIMESTAMP '2024-06-25 18:00:00'
