-- all (group 1, group 2) user pairs: wins of group 1 and ties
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
a AS (SELECT ctr FROM u WHERE exp_group = 1 AND ctr IS NOT NULL),
b AS (SELECT ctr FROM u WHERE exp_group = 2 AND ctr IS NOT NULL),
c AS (SELECT (SELECT COUNT(*) FROM a) * (SELECT COUNT(*) FROM b) AS pairs,
             (SELECT COUNT(*) FROM a JOIN b ON a.ctr > b.ctr) AS wins,
             (SELECT COUNT(*) FROM a JOIN b ON a.ctr = b.ctr) AS ties)
SELECT pairs, wins, ties, wins::DOUBLE / NULLIF(pairs, 0) AS share FROM c
