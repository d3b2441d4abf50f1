-- per UTC day with feed rows: distinct users, rows, likes and views
SELECT CAST(timezone('UTC', time) AS DATE) AS day, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE action = 'like') AS likes, COUNT(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions GROUP BY 1
