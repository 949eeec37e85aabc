SELECT m.id, sender.lastname AS from_name, recipient.lastname AS to_name
FROM messages m
LEFT JOIN players sender ON sender.id = from_user_id
LEFT JOIN players recipient ON recipient.id = to_user_id
