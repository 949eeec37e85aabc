SELECT * FROM (
    SELECT 'players', id, 'phone', 'required'
    FROM players WHERE phone IS NULL
    UNION ALL
    SELECT 'stadiums', id, 'photo_path', 'required'
    FROM stadiums WHERE photo_path IS NULL
    UNION ALL
    SELECT 'players', id, 'phone', 'range'
    FROM players WHERE phone < 0
    UNION ALL
    SELECT 'stadiums', id, 'max_players', 'range'
    FROM stadiums WHERE max_players NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT 'match_offer', id, 'places', 'range'
    FROM match_offer WHERE places NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT 'players', id, 'firstname', 'length'
    FROM players WHERE length(firstname) > 50
    UNION ALL
    SELECT 'players', id, 'lastname', 'length'
    FROM players WHERE length(lastname) > 50
    UNION ALL
    SELECT 'players', id, 'email', 'length'
    FROM players WHERE length(email) > 120
    UNION ALL
    SELECT 'player_profiles', player_id, 'homeland', 'length'
    FROM player_profiles WHERE length(homeland) > 50
    UNION ALL
    SELECT 'player_profiles', player_id, 'native_language', 'length'
    FROM player_profiles WHERE length(native_language) > 50
    UNION ALL
    SELECT 'stadiums', id, 'address', 'length'
    FROM stadiums WHERE length(address) > 50
    UNION ALL
    SELECT 'stadiums', id, 'photo_path', 'length'
    FROM stadiums WHERE length(photo_path) > 255
    UNION ALL
    SELECT 'media', id, 'filename', 'length'
    FROM media WHERE length(filename) > 255
    UNION ALL
    SELECT 'media', id, 'file_location', 'length'
    FROM media WHERE length(file_location) > 255
    UNION ALL
    SELECT 'shop_users', id, 'full_name', 'length'
    FROM shop_users WHERE length(full_name) > 255
) offences (table_name, row_id, column_name, rule)
