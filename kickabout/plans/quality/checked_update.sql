WITH mails AS (
    SELECT id, email, regexp_replace(lower(email), '@club\.test$', '@mail.example') AS new
    FROM players
),
mail_outcomes AS (
    SELECT *, CASE
        WHEN new IS NOT DISTINCT FROM email THEN 'unchanged'
        WHEN EXISTS (FROM mails o WHERE o.email = m.new OR (o.new = m.new AND o.id < m.id))
            THEN 'duplicate'
        ELSE 'updated' END AS outcome
    FROM mails m
),
offer_outcomes AS (
    SELECT *, CASE
        WHEN start_time <= TIMESTAMP '2024-06-15 18:00:00' OR coalesce(stadium_id, places) IS NULL
            THEN 'unchanged'
        WHEN stadium_id IS NOT NULL AND stadium_id + 1 NOT IN (SELECT id FROM stadiums)
            THEN 'unknown_stadium'
        WHEN places NOT BETWEEN 1 AND 256 THEN 'bad_places'
        ELSE 'updated' END AS outcome
    FROM match_offer
),
media_outcomes AS (
    SELECT *, if(trim(filename, ' ') = '', NULL, filename) AS new_filename,
        if(trim(body, ' ') = '', NULL, body) AS new_body,
        CASE
            WHEN new_filename IS NOT DISTINCT FROM filename AND new_body IS NOT DISTINCT FROM body
                THEN 'unchanged'
            WHEN coalesce(new_filename, new_body) IS NULL THEN 'no_text'
            ELSE 'updated' END AS outcome
    FROM media
)
SELECT 'players' AS table_name, id AS row_id, outcome, if(outcome = 'updated', new, email) AS email
FROM mail_outcomes
UNION ALL BY NAME
SELECT 'match_offer' AS table_name, id AS row_id, outcome,
    stadium_id + (outcome = 'updated')::INT AS stadium_id,
    (places - (outcome = 'updated')::INT)::INT AS places
FROM offer_outcomes
UNION ALL BY NAME
SELECT 'media' AS table_name, id AS row_id, outcome,
    if(outcome = 'updated', new_filename, filename) AS filename,
    if(outcome = 'updated', new_body, body) AS body
FROM media_outcomes
