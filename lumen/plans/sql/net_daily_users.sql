-- new + retained - gone per day up to 2024-04-30
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) <= DATE '2024-04-30'),
     s AS (SELECT a.d AS day, 1 AS w FROM p a
           UNION ALL
           SELECT a.d + 1 AS day, -1 AS w
           FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND b.d = a.d + 1
           WHERE b.user_id IS NULL AND a.d + 1 <= DATE '2024-04-30')
SELECT day, SUM(w)::BIGINT AS net_users FROM s GROUP BY day
