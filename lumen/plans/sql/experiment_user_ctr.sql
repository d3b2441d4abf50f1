-- per-user likes, views and CTR of groups 1 and 2 over 2024-04-08 .. 2024-04-14
WITH 
u AS (SELECT exp_group, user_id,
             COUNT(*) FILTER (WHERE action = 'like') AS likes,
             COUNT(*) FILTER (WHERE action = 'view') AS views,
             (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE
                 / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM feed_actions
      WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'
        AND exp_group IN (1, 2)
      GROUP BY exp_group, user_id)
SELECT * FROM u
