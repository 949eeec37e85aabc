SELECT id, full_name AS name FROM shop_users WHERE full_name IS NOT NULL
