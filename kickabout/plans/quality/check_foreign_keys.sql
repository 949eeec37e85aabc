SELECT *, count(*) AS n_rows FROM (
    SELECT 'player_profiles', 'player_id', c.player_id
    FROM player_profiles c ANTI JOIN players p ON p.id = c.player_id
    UNION ALL
    SELECT 'likes', 'user_id', c.user_id
    FROM likes c ANTI JOIN players p ON p.id = c.user_id
    UNION ALL
    SELECT 'tariffs', 'stadium_id', c.stadium_id
    FROM tariffs c ANTI JOIN stadiums p ON p.id = c.stadium_id
    UNION ALL
    SELECT 'match_offer', 'stadium_id', c.stadium_id
    FROM match_offer c ANTI JOIN stadiums p ON p.id = c.stadium_id
    UNION ALL
    SELECT 'matches_players', 'match_id', c.match_id
    FROM matches_players c ANTI JOIN match_offer p ON p.id = c.match_id
    UNION ALL
    SELECT 'media', 'match_id', c.match_id
    FROM media c ANTI JOIN match_offer p ON p.id = c.match_id
    UNION ALL
    SELECT 'likes', 'media_id', c.media_id
    FROM likes c ANTI JOIN media p ON p.id = c.media_id
) orphans (child_table, child_column, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
