SELECT midnight::DATE AS day, (player_id IS NOT NULL)::INT AS day_matched
FROM range(DATE '2018-08-01', DATE '2018-09-01', INTERVAL 1 DAY) days (midnight)
LEFT JOIN player_profiles ON created_at::DATE = midnight::DATE
