WITH coming AS (
    SELECT *,
        hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS second_of_day
    FROM match_offer
    WHERE start_time BETWEEN TIMESTAMP '2024-06-15 18:00:00' AND TIMESTAMP '2024-06-25 18:00:00'
),
bookings AS (
    SELECT match_id, player_id, TIMESTAMP '2024-06-15 18:00:00' - start_time AS age
    FROM matches_players JOIN match_offer ON id = match_id
)
SELECT 'schedule' AS report, count(*) AS n_rows
FROM coming o LEFT JOIN tariffs t ON t.stadium_id = o.stadium_id
    AND CASE WHEN tarif_starts <= tarif_ends
        THEN second_of_day BETWEEN tarif_starts AND tarif_ends
        ELSE second_of_day >= tarif_starts OR second_of_day <= tarif_ends END
UNION ALL
SELECT 'squads', count(*) FROM bookings WHERE age < INTERVAL 0 DAY
UNION ALL
SELECT 'homelands', count(*) FROM (SELECT DISTINCT homeland FROM player_profiles)
UNION ALL
SELECT 'participation', count(DISTINCT player_id) FROM bookings
WHERE age BETWEEN INTERVAL 0 DAY AND INTERVAL 14 DAY
UNION ALL
SELECT 'co_participants', least(10, count(DISTINCT player_id)) FROM bookings
WHERE age BETWEEN INTERVAL 0 DAY AND INTERVAL 21 DAY
    AND match_id IN (SELECT match_id FROM bookings WHERE player_id = 17)
