SELECT id, places::INT AS places,
    row_number() OVER (ORDER BY places IS NOT DISTINCT FROM 0, places NULLS FIRST, id) AS position
FROM match_offer
