-- views and likes per user and demographic group on 2024-04-30
SELECT DATE '2024-04-30' AS event_date, user_id, gender, age, os,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-04-30'
GROUP BY user_id, gender, age, os
