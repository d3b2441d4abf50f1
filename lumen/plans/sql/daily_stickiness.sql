-- DAU over calendar-month MAU, 2024-04-01 .. 2024-04-30
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
     m AS (SELECT date_trunc('month', d) AS mo, COUNT(DISTINCT user_id) AS mau FROM p GROUP BY 1),
     dd AS (SELECT d, date_trunc('month', d) AS mo, COUNT(*) AS dau FROM p GROUP BY 1, 2)
SELECT dd.d AS day, dau, mau, 100 * dau::DOUBLE / mau AS stickiness_pct
FROM dd JOIN m USING (mo)
