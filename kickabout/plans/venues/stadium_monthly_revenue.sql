WITH offers AS (
    SELECT *,
        hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS second_of_day
    FROM match_offer
),
priced AS (
    SELECT *, (SELECT count(*) FROM matches_players WHERE match_id = id) AS booked,
        (SELECT min(price) FROM tariffs t WHERE t.stadium_id = o.stadium_id
            AND CASE WHEN tarif_starts <= tarif_ends
                THEN second_of_day BETWEEN tarif_starts AND tarif_ends
                ELSE second_of_day >= tarif_starts OR second_of_day <= tarif_ends END) AS price
    FROM offers o
)
SELECT stadium_id, date_trunc('month', start_time)::DATE AS month, count(*) AS offers,
    sum(booked)::BIGINT AS bookings,
    sum(if(price IS NULL, booked, 0))::BIGINT AS unpriced_bookings,
    coalesce(sum(booked * price), 0)::DECIMAL(18, 2) AS revenue
FROM priced GROUP BY ALL
