WITH texts AS (SELECT created_at AS text FROM shop_users UNION SELECT updated_at FROM shop_users),
parsed AS (
    SELECT text, try_strptime(text || ' AM', '%d.%m.%Y %I:%M %p') AS moment FROM texts
    WHERE regexp_full_match(text, '\d\d?\.\d\d?\.[1-9]\d{3} (0?[1-9]|1[012]):\d\d')
)
SELECT id, full_name, birthday_at, c.moment AS created_at, u.moment AS updated_at,
    (s.created_at IS NULL OR c.moment IS NOT NULL)
        AND (s.updated_at IS NULL OR u.moment IS NOT NULL) AS migrated
FROM shop_users s
LEFT JOIN parsed c ON c.text = s.created_at
LEFT JOIN parsed u ON u.text = s.updated_at
