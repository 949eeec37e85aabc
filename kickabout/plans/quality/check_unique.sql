SELECT key_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'players.email' AS key_name, email AS key_value FROM players
    UNION ALL
    SELECT 'players.phone', phone::VARCHAR FROM players
    UNION ALL
    SELECT 'booking_requests.seq', seq::VARCHAR FROM booking_requests
    UNION ALL
    SELECT 'matches_players.match_id,player_id', match_id || ',' || player_id FROM matches_players)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
