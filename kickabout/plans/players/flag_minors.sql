SELECT * REPLACE (if(birthday > DATE '2006-06-15', 1, is_active) AS is_active) FROM player_profiles
