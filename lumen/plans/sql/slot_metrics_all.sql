-- feed and messenger metrics of every 15-minute slot
WITH 
f AS (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS slot,
             COUNT(DISTINCT user_id) AS users_feed,
             COUNT(*) FILTER (WHERE action = 'like') AS likes,
             COUNT(*) FILTER (WHERE action = 'view') AS views
      FROM feed_actions  GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS slot,
             COUNT(DISTINCT user_id) AS users_message, COUNT(reciever_id) AS messages
      FROM message_actions  GROUP BY 1),
metrics AS (SELECT COALESCE(f.slot, m.slot) AS slot,
                   COALESCE(users_feed, 0) AS users_feed, COALESCE(likes, 0) AS likes,
                   COALESCE(views, 0) AS views,
                   100 * COALESCE(likes, 0)::DOUBLE / NULLIF(COALESCE(views, 0), 0) AS ctr,
                   COALESCE(users_message, 0) AS users_message, COALESCE(messages, 0) AS messages
            FROM f FULL JOIN m ON f.slot = m.slot)
SELECT slot, users_feed, likes, views, ctr, users_message, messages
FROM metrics
