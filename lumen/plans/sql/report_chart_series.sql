-- the four report chart series for as_of 2024-05-01 (days 2024-04-01 .. 2024-04-30)
WITH f AS (SELECT user_id, action, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
     ctr AS (SELECT 'ctr' AS metric, d AS day,
                    100 * (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE
                        / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS value
             FROM f WHERE d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' GROUP BY d),
     c AS (SELECT user_id, MIN(d) AS cd FROM f GROUP BY user_id),
     coh AS (SELECT 'cohort_users' AS metric, f.d AS day, COUNT(DISTINCT f.user_id)::DOUBLE AS value
             FROM f JOIN c USING (user_id)
             WHERE c.cd = DATE '2024-04-01' AND f.d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
             GROUP BY f.d),
     pr AS (SELECT DISTINCT user_id, d FROM f WHERE d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'),
     m AS (SELECT date_trunc('month', d) AS mo, COUNT(DISTINCT user_id) AS mau FROM pr GROUP BY 1),
     st AS (SELECT 'stickiness' AS metric, pr.d AS day, 100 * COUNT(*)::DOUBLE / MAX(m.mau) AS value
            FROM pr JOIN m ON date_trunc('month', pr.d) = m.mo GROUP BY pr.d),
     p AS (SELECT DISTINCT user_id, d FROM f WHERE d <= DATE '2024-04-30'),
     s AS (SELECT a.d AS day, 1 AS w FROM p a
           UNION ALL
           SELECT a.d + 1 AS day, -1 AS w
           FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND b.d = a.d + 1
           WHERE b.user_id IS NULL AND a.d + 1 <= DATE '2024-04-30'),
     net AS (SELECT 'net_users' AS metric, day, SUM(w)::DOUBLE AS value FROM s
             WHERE day >= DATE '2024-04-01' GROUP BY day)
SELECT * FROM ctr WHERE value IS NOT NULL
UNION ALL SELECT * FROM coh
UNION ALL SELECT * FROM st
UNION ALL SELECT * FROM net
