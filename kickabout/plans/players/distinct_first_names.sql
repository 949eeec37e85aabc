SELECT firstname, row_number() OVER (ORDER BY firstname DESC NULLS LAST) AS position
FROM players GROUP BY firstname
