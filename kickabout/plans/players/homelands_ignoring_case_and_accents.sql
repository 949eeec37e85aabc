SELECT first(homeland ORDER BY n DESC, homeland) AS homeland, sum(n)::BIGINT AS total,
    count(homeland) AS spellings
FROM (SELECT homeland, count(*) AS n FROM player_profiles GROUP BY homeland) exact
GROUP BY lower(strip_accents(exact.homeland))
