SELECT p_partkey AS id, n_name AS catalog_name, p_name AS product_name, p_type AS description,
    p_retailprice AS price
FROM part LEFT JOIN nation ON n_nationkey = p_size
