SELECT TIMESTAMP '2024-06-15 18:00:00' AS created_at, *
FROM (
    SELECT 'users' AS table_name, id AS primary_key_id, full_name AS name FROM shop_users
    UNION ALL
    SELECT 'catalogs', n_nationkey, n_name FROM nation
    UNION ALL
    SELECT 'products', p_partkey, p_name FROM part)
