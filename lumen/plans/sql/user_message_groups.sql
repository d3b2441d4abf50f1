-- messages sent and received and distinct partners per user on 2024-04-30
WITH 
mm AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions WHERE CAST(timezone('UTC', time) AS DATE) = DATE '2024-04-30'),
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
        FROM s FULL JOIN r ON s.d = r.d AND s.user_id = r.user_id)
SELECT d AS event_date, user_id, gender, age, os, messages_sent, users_sent, messages_received, users_received
FROM msg
