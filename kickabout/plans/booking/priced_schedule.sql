WITH coming AS (
    SELECT *,
        hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS second_of_day
    FROM match_offer
    WHERE start_time BETWEEN TIMESTAMP '2024-06-15 18:00:00' AND TIMESTAMP '2024-06-25 18:00:00'
)
SELECT address, strftime(start_time, '%d %B, %H:%M') AS beginning_time, price,
    places::INT AS places_left
FROM coming o
LEFT JOIN stadiums s ON s.id = o.stadium_id
LEFT JOIN tariffs t ON t.stadium_id = o.stadium_id
    AND CASE WHEN tarif_starts <= tarif_ends
        THEN second_of_day BETWEEN tarif_starts AND tarif_ends
        ELSE second_of_day >= tarif_starts OR second_of_day <= tarif_ends END
