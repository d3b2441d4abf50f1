-- per-dimension sums of matched feed and message groups for every day with rows
WITH 
fg AS (SELECT CAST(timezone('UTC', time) AS DATE) AS d, user_id, gender, age, os,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes
       FROM feed_actions  GROUP BY 1, 2, 3, 4, 5),
mm AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions ),
s AS (SELECT d, user_id, gender, age, os, COUNT(reciever_id) AS messages_sent,
             COUNT(DISTINCT reciever_id) AS users_sent
      FROM mm GROUP BY d, user_id, gender, age, os),
r AS (SELECT d, reciever_id AS user_id, COUNT(*) AS messages_received,
             COUNT(DISTINCT user_id) AS users_received
      FROM mm WHERE reciever_id IS NOT NULL GROUP BY d, reciever_id),
msg AS (SELECT COALESCE(s.d, r.d) AS d, COALESCE(s.user_id, r.user_id) AS user_id, s.gender, s.age, s.os,
               COALESCE(messages_sent, 0) AS messages_sent, COALESCE(users_sent, 0) AS users_sent,
               COALESCE(messages_received, 0) AS messages_received,
               COALESCE(users_received, 0) AS users_received
        FROM s FULL JOIN r ON s.d = r.d AND s.user_id = r.user_id),
act AS (SELECT fg.d AS event_date, fg.user_id, fg.gender, fg.age, fg.os, fg.views, fg.likes,
               msg.messages_sent, msg.users_sent, msg.messages_received, msg.users_received
        FROM fg JOIN msg ON fg.d = msg.d AND fg.user_id = msg.user_id
             AND fg.gender IS NOT DISTINCT FROM msg.gender AND fg.age IS NOT DISTINCT FROM msg.age
             AND fg.os IS NOT DISTINCT FROM msg.os)

SELECT event_date, 'gender' AS dimension, CASE WHEN gender = 0 THEN 'Female' WHEN gender = 1 THEN 'Male' ELSE CAST(gender AS VARCHAR) END AS dimension_value, SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(messages_received)::BIGINT AS messages_received, SUM(messages_sent)::BIGINT AS messages_sent, SUM(users_received)::BIGINT AS users_received, SUM(users_sent)::BIGINT AS users_sent
FROM act WHERE gender IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'age', CAST(age AS VARCHAR), SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(messages_received)::BIGINT AS messages_received, SUM(messages_sent)::BIGINT AS messages_sent, SUM(users_received)::BIGINT AS users_received, SUM(users_sent)::BIGINT AS users_sent FROM act WHERE age IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'os', os, SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes, SUM(messages_received)::BIGINT AS messages_received, SUM(messages_sent)::BIGINT AS messages_sent, SUM(users_received)::BIGINT AS users_received, SUM(users_sent)::BIGINT AS users_sent FROM act WHERE os IS NOT NULL GROUP BY 1, 2, 3
