WITH offers AS (
    SELECT *,
        hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS second_of_day
    FROM match_offer
)
SELECT id AS match_id, count(t.price) AS bands,
    CASE bands WHEN 0 THEN 'no_band' WHEN 1 THEN 'priced' ELSE 'ambiguous' END AS status,
    CASE bands WHEN 1 THEN min(t.price) END AS price
FROM offers o LEFT JOIN tariffs t ON t.stadium_id = o.stadium_id
    AND CASE WHEN tarif_starts <= tarif_ends
        THEN second_of_day BETWEEN tarif_starts AND tarif_ends
        ELSE second_of_day >= tarif_starts OR second_of_day <= tarif_ends END
GROUP BY id
