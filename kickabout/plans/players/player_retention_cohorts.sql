WITH active AS (
    SELECT DISTINCT player_id, date_trunc('week', start_time)::DATE AS week
    FROM matches_players JOIN match_offer ON id = match_id
    WHERE start_time <= TIMESTAMP '2024-06-15 18:00:00'
),
followed AS (
    SELECT player_id, min(week) AS cohort_week,
        unnest(range((DATE '2024-06-10' - min(week)) // 7 + 1))::INT AS weeks_since
    FROM active GROUP BY player_id
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS active_players,
    active_players / cohort_size AS retention
FROM followed f
LEFT JOIN active a ON a.player_id = f.player_id AND week = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since
