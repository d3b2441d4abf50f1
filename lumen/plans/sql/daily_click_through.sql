-- likes, views, CTR % and mean user id per day over the 30 days before 2024-05-01
SELECT d AS day,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       100 * (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE
           / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr_pct,
       AVG(user_id) AS avg_user_id
FROM (SELECT *, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions)
WHERE d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
GROUP BY d
