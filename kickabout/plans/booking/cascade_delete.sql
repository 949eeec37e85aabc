SELECT match_id, player_id FROM matches_players
WHERE match_id NOT IN (
    SELECT id FROM match_offer WHERE stadium_id IS NULL AND id NOT IN (SELECT match_id FROM media))
