-- CTR of 50 salted md5 hash buckets per group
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
SELECT exp_group, (('0x' || md5(CAST(user_id AS VARCHAR) || '-exp_mess_1'))::UHUGEINT % 50)::INTEGER AS bucket,
       COUNT(*) AS users, SUM(likes) AS likes, SUM(views) AS views,
       SUM(likes)::DOUBLE / NULLIF(SUM(views), 0) AS bucket_ctr
FROM u GROUP BY 1, 2
