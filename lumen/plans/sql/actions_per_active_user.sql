-- rows, distinct users and their ratio on 2024-04-30
SELECT DATE '2024-04-30' AS day, COUNT(*) AS events, COUNT(DISTINCT user_id) AS dau,
       COUNT(*)::DOUBLE / NULLIF(COUNT(DISTINCT user_id), 0) AS events_per_dau
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-04-30'
