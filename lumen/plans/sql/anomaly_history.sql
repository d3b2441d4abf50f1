-- every slot and metric deviating more than 25 % from the same slot a day earlier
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
            FROM f FULL JOIN m ON f.slot = m.slot),
long AS (SELECT slot, 'users_feed' AS metric, users_feed::DOUBLE AS value FROM metrics
         UNION ALL SELECT slot, 'likes', likes::DOUBLE FROM metrics
         UNION ALL SELECT slot, 'views', views::DOUBLE FROM metrics
         UNION ALL SELECT slot, 'ctr', ctr FROM metrics
         UNION ALL SELECT slot, 'users_message', users_message::DOUBLE FROM metrics
         UNION ALL SELECT slot, 'messages', messages::DOUBLE FROM metrics),
dev AS (SELECT c.slot, c.metric, c.value AS current_value, p.value AS previous_value,
               CASE WHEN c.value IS NULL OR p.value IS NULL THEN NULL
                    WHEN c.value = 0 AND p.value = 0 THEN NULL
                    ELSE 100 * abs(least(c.value, p.value) / greatest(c.value, p.value) - 1) END AS deviation_pct
        FROM long c JOIN long p ON p.slot = c.slot - INTERVAL 24 HOURS AND p.metric = c.metric)
SELECT slot, metric, current_value, previous_value, deviation_pct
FROM dev WHERE deviation_pct > 25
