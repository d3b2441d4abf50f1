-- per-user CTR smoothed toward the group's global CTR with alpha 5
WITH 
u AS (SELECT exp_group, user_id,
             COUNT(*) FILTER (WHERE action = 'like') AS likes,
             COUNT(*) FILTER (WHERE action = 'view') AS views,
             (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE
                 / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM feed_actions
      WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2024-04-08' AND DATE '2024-04-14'
        AND exp_group IN (1, 2)
      GROUP BY exp_group, user_id),
g AS (SELECT exp_group, SUM(likes)::DOUBLE / NULLIF(SUM(views), 0) AS global_ctr FROM u GROUP BY exp_group)
SELECT exp_group, user_id, likes, views, (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
