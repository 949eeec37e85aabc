SELECT id, 'shop_users' AS origin, id AS origin_id, full_name AS name FROM shop_users
UNION ALL
SELECT id, 'players', id, lastname FROM players ANTI JOIN shop_users USING (id)
UNION ALL
SELECT greatest((SELECT max(id) FROM players), (SELECT max(id) FROM shop_users))
    + row_number() OVER (ORDER BY id), 'players', id, lastname
FROM players SEMI JOIN shop_users USING (id)
