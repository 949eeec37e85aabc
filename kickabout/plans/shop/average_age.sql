WITH ages AS (
    SELECT 2024 - year(birthday_at) + CASE
        WHEN birthday_at <= DATE '2024-06-15' THEN -(strftime(birthday_at, '%m%d') > '0615')::INT
        ELSE (strftime(birthday_at, '%m%d') < '0615')::INT END AS age
    FROM shop_users
)
SELECT (sign(sum(age)) * ((abs(sum(age)) * 20000 + count(age)) // (2 * count(age)))::BIGINT
    * 0.0001)::DECIMAL(12, 4) AS average_age
FROM ages
