WITH requests AS (SELECT DISTINCT seq, op, match_id, player_id FROM booking_requests),
final AS (
    SELECT match_id, player_id FROM matches_players b
    WHERE NOT EXISTS (
        FROM requests c
        WHERE c.op = 'cancel' AND c.match_id = b.match_id AND c.player_id = b.player_id)
    UNION ALL
    SELECT match_id, player_id FROM requests b
    WHERE op = 'book' AND NOT EXISTS (
        FROM requests c
        WHERE c.op = 'cancel' AND c.match_id = b.match_id AND c.player_id = b.player_id
            AND c.seq > b.seq)
)
SELECT match_id, player_id FROM final
