SELECT count(*) FILTER (gender = 'f') AS female_likes, count(*) FILTER (gender = 'm') AS male_likes
FROM likes JOIN player_profiles ON player_id = user_id
