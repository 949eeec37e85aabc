SELECT
    CASE WHEN o.birthday IS NULL THEN 'unknown'
        WHEN o.birthday > DATE '2014-06-15' THEN 'under_10'
        WHEN o.birthday > DATE '2006-06-15' THEN 'under_18'
        ELSE 'adult' END AS owner_age,
    if(liker.gender IN ('f', 'm'), liker.gender, 'other') AS liker_gender,
    count(*) AS total_likes, count(DISTINCT l.user_id) AS likers
FROM likes l
LEFT JOIN media m ON m.id = l.media_id
LEFT JOIN player_profiles o ON o.player_id = m.user_id
LEFT JOIN player_profiles liker ON liker.player_id = l.user_id
GROUP BY ALL
