SELECT * FROM messages
QUALIFY row_number() OVER (
    PARTITION BY to_user_id ORDER BY created_at DESC NULLS LAST, id DESC) <= 5
