SELECT homeland, count(*) AS total, rank() OVER (ORDER BY count(*) DESC) AS position
FROM player_profiles GROUP BY homeland
