-- feed rows per user on 2024-04-30
SELECT user_id, COUNT(*) AS events
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-04-30'
GROUP BY user_id
