-- distinct feed users per UTC day, 2024-04-01 .. 2024-04-30
SELECT d AS day, COUNT(DISTINCT user_id) AS users
FROM (SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions)
WHERE d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
GROUP BY d
