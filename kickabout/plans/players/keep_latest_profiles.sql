SELECT * FROM player_profiles ORDER BY created_at DESC NULLS LAST, player_id DESC LIMIT 5
