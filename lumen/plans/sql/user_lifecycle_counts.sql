-- new / retained / gone users per day up to 2024-04-30, gone negative
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) <= DATE '2024-04-30'),
     s AS (SELECT a.d AS day, CASE WHEN b.user_id IS NULL THEN 'new' ELSE 'retained' END AS status
           FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND b.d = a.d - 1
           UNION ALL
           SELECT a.d + 1 AS day, 'gone' AS status
           FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND b.d = a.d + 1
           WHERE b.user_id IS NULL AND a.d + 1 <= DATE '2024-04-30')
SELECT day, status, CASE WHEN status = 'gone' THEN -COUNT(*) ELSE COUNT(*) END AS users
FROM s GROUP BY day, status
