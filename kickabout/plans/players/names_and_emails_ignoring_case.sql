WITH spelled AS (
    SELECT id, unnest(['firstname', 'lastname', 'email']) AS column_name,
        unnest([firstname, lastname, email]) AS spelling
    FROM players
),
-- DuckDB maps letters one to one, so Unicode's two special cases are spelled out.
lowered AS (
    SELECT *, lower(regexp_replace(
        replace(spelling, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS value
    FROM spelled
)
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY value DESC NULLS LAST) AS position,
    value, count(*) AS n_players, min(id) AS first_id, count(DISTINCT spelling) AS spellings,
    column_name = 'email' AND value IS NOT NULL AND count(*) > 1 AS breaks_unique
FROM lowered GROUP BY column_name, value
