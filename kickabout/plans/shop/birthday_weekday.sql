SELECT id, (isodow(make_date(2020, month(birthday_at), day(birthday_at))) - 1)::INT AS weekday
FROM shop_users
