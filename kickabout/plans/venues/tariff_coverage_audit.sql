WITH offers AS (
    SELECT *,
        hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS second_of_day
    FROM match_offer
),
borders AS (
    SELECT id AS stadium_id, 0 AS second_of_day FROM stadiums
    UNION SELECT stadium_id, tarif_starts FROM tariffs
    UNION SELECT stadium_id, tarif_ends::BIGINT + 1 FROM tariffs
),
probes AS (
    SELECT stadium_id, second_of_day, 0 AS offers,
        lead(second_of_day, 1, 86400) OVER (PARTITION BY stadium_id ORDER BY second_of_day)
            - second_of_day AS seconds
    FROM borders WHERE second_of_day BETWEEN 0 AND 86399
    UNION ALL
    SELECT stadium_id, second_of_day, 1, 0 FROM offers
),
depths AS (
    SELECT *, (SELECT count(*) FROM tariffs t WHERE t.stadium_id = o.stadium_id
        AND CASE WHEN tarif_starts <= tarif_ends
            THEN second_of_day BETWEEN tarif_starts AND tarif_ends
            ELSE second_of_day >= tarif_starts OR second_of_day <= tarif_ends END) AS depth
    FROM probes o
)
SELECT id AS stadium_id, (SELECT count(*) FROM tariffs t WHERE t.stadium_id = id) AS bands,
    sum(if(depth = 0, seconds, 0))::BIGINT AS uncovered_seconds,
    sum(if(depth > 1, seconds, 0))::BIGINT AS overlap_seconds,
    sum(if(depth = 0, offers, 0))::BIGINT AS unpriced_offers,
    sum(if(depth > 1, offers, 0))::BIGINT AS ambiguous_offers
FROM stadiums JOIN depths ON depths.stadium_id = id
GROUP BY id
