-- morning report figures for report dates 2024-04-01 .. 2024-04-30
WITH f AS (SELECT user_id, action, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
     dates AS (SELECT CAST(r AS DATE) AS report_date
               FROM generate_series(DATE '2024-04-01', DATE '2024-04-30', INTERVAL 1 DAY) AS t(r)),
     daily AS (SELECT d, COUNT(*) FILTER (WHERE action = 'like') AS likes,
                      COUNT(*) FILTER (WHERE action = 'view') AS views,
                      COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS dau
               FROM f GROUP BY d),
     p AS (SELECT DISTINCT user_id, d FROM f),
     c AS (SELECT user_id, MIN(d) AS cd FROM p GROUP BY user_id),
     cells AS (SELECT c.cd, p.d, COUNT(*) AS users FROM p JOIN c USING (user_id) GROUP BY 1, 2),
     churn AS (SELECT cd + 29 AS report_date, MAX(users) AS mx, MIN(users) AS mn
               FROM cells WHERE d <= cd + 29 GROUP BY 1)
SELECT dates.report_date,
       100 * likes::DOUBLE / NULLIF(views, 0) AS ctr,
       COALESCE(dau, 0) AS dau,
       (1 - mn::DOUBLE / mx) * 100 AS churn_pct,
       n_rows::DOUBLE / NULLIF(dau, 0) AS actions_per_dau
FROM dates LEFT JOIN daily ON daily.d = dates.report_date
           LEFT JOIN churn ON churn.report_date = dates.report_date
