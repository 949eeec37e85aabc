WITH offers AS (
    SELECT *, hour(start_time) * 3600 + minute(start_time) * 60 + second(start_time) AS clock,
        start_time <= TIMESTAMP '2024-06-15 18:00:00' AS past
    FROM match_offer
),
booked AS (
    SELECT player_id, o.*, (
        SELECT min(price) FROM tariffs t
        WHERE t.stadium_id = o.stadium_id AND if(tarif_starts <= tarif_ends,
            clock BETWEEN tarif_starts AND tarif_ends, clock >= tarif_starts OR clock <= tarif_ends)
    ) AS price
    FROM matches_players JOIN offers o ON o.id = match_id
),
friends AS (
    SELECT DISTINCT unnest([initiator_user_id, target_user_id]) AS one,
        unnest([target_user_id, initiator_user_id]) AS other
    FROM friend_requests WHERE status = 'approved' AND initiator_user_id <> target_user_id
)
SELECT p.id AS player_id, homeland,
    (SELECT count(*) FROM booked WHERE player_id = p.id AND past) AS played,
    (SELECT count(*) FROM booked WHERE player_id = p.id AND NOT past) AS upcoming,
    (SELECT max(start_time) FROM booked WHERE player_id = p.id AND past) AS last_played,
    (SELECT stadium_id FROM booked WHERE player_id = p.id AND past AND stadium_id IS NOT NULL
        GROUP BY stadium_id ORDER BY count(*) DESC, stadium_id LIMIT 1) AS usual_stadium,
    (SELECT coalesce(sum(price), 0) FROM booked WHERE player_id = p.id AND past)::DECIMAL(18, 2)
        AS spent,
    (SELECT count(*) FROM friends WHERE one = p.id) AS friends,
    (SELECT count(*) FROM messages WHERE from_user_id = p.id) AS messages_sent,
    (SELECT count(*) FROM likes JOIN media m ON m.id = media_id WHERE m.user_id = p.id)
        AS likes_received
FROM players p LEFT JOIN player_profiles f ON f.player_id = p.id
