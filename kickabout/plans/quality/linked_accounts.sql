WITH RECURSIVE alike AS (
    SELECT a.id, b.id AS other FROM players a JOIN players b ON a.phone = b.phone
    UNION
    SELECT a.id, b.id FROM players a JOIN players b ON a.email = b.email AND trim(a.email, ' ') <> ''
),
linked AS (
    SELECT id, other FROM alike
    UNION
    SELECT linked.id, alike.other FROM linked JOIN alike ON alike.id = linked.other
)
SELECT id AS player_id, min(other) AS group_id, count(*) AS group_size
FROM linked GROUP BY id HAVING count(*) > 1
