WITH good_players AS (
    SELECT id FROM players p
    WHERE phone >= 0
        AND coalesce(length(firstname), 0) <= 50
        AND coalesce(length(lastname), 0) <= 50
        AND coalesce(length(email), 0) <= 120
        AND NOT EXISTS (FROM players q WHERE q.phone = p.phone AND q.id < p.id)
        AND NOT EXISTS (FROM players q WHERE q.email = p.email AND q.id < p.id)
),
good_stadiums AS (
    SELECT id FROM stadiums
    WHERE length(photo_path) <= 255 AND coalesce(length(address), 0) <= 50
        AND max_players BETWEEN 0 AND 255
),
good_offers AS (
    SELECT id FROM match_offer
    WHERE (stadium_id IS NULL OR stadium_id IN (FROM good_stadiums))
        AND coalesce(places, 0) BETWEEN 0 AND 255
),
verdicts (table_name, loaded) AS (
    SELECT 'players', id IN (FROM good_players) FROM players
    UNION ALL
    SELECT 'stadiums', id IN (FROM good_stadiums) FROM stadiums
    UNION ALL
    SELECT 'match_offer', id IN (FROM good_offers) FROM match_offer
    UNION ALL
    SELECT 'player_profiles', player_id IN (FROM good_players)
        AND coalesce(length(homeland), 0) <= 50 AND coalesce(length(native_language), 0) <= 50
    FROM player_profiles
    UNION ALL
    SELECT 'tariffs', stadium_id IS NULL OR stadium_id IN (FROM good_stadiums) FROM tariffs
    UNION ALL
    SELECT 'matches_players', match_id IN (FROM good_offers) FROM matches_players
    UNION ALL
    SELECT 'media', match_id IN (FROM good_offers)
        AND coalesce(length(filename), 0) <= 255 AND coalesce(length(file_location), 0) <= 255
    FROM media
)
SELECT table_name, count(loaded) AS rows_in,
    count(*) FILTER (loaded) AS rows_loaded, count(*) FILTER (NOT loaded) AS rows_rejected
FROM unnest([
    'players', 'player_profiles', 'stadiums', 'tariffs', 'match_offer', 'matches_players', 'media'
]) names (table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY table_name
