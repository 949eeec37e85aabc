SELECT * FROM customer SEMI JOIN orders ON o_custkey = c_custkey
