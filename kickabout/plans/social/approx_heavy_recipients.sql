SELECT to_user_id AS user_id, count(*) AS approx_messages,
    sum(count(*)) OVER ()::BIGINT AS all_messages
FROM messages WHERE to_user_id IS NOT NULL
GROUP BY to_user_id
QUALIFY approx_messages * 500 >= all_messages
