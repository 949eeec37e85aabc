SELECT id,
    ['Доброй ночи!', 'Доброе утро!', 'Добрый день!', 'Добрый вечер!'][hour(created_at) // 6 + 1]
        AS greeting
FROM messages
