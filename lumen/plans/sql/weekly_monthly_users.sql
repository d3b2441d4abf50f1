-- distinct feed users per ISO week (Monday start) and per calendar month
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions)
SELECT 'week' AS period, CAST(date_trunc('week', d) AS DATE) AS period_start, COUNT(DISTINCT user_id) AS users
FROM p GROUP BY 1, 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), COUNT(DISTINCT user_id) FROM p GROUP BY 1, 2
