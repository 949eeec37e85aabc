SELECT count(*) AS total_likes
FROM likes JOIN media m ON m.id = media_id JOIN player_profiles ON player_id = m.user_id
WHERE birthday > DATE '2014-06-15'
