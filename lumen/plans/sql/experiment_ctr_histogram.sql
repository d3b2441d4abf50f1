-- shared-range user-CTR histogram per group with the auto bin count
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
v AS (SELECT exp_group, ctr FROM u WHERE ctr IS NOT NULL),
s AS (SELECT MIN(ctr) AS lo, MAX(ctr) AS hi, COUNT(*) AS n,
             quantile_cont(ctr, 0.75) - quantile_cont(ctr, 0.25) AS iqr FROM v),
k AS (SELECT lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE greatest(ceil(log2(n)) + 1,
                                COALESCE(CASE WHEN iqr > 0 THEN ceil((hi - lo) / (2 * iqr * pow(n, -1.0 / 3))) END,
                                         ceil(log2(n)) + 1)) END::INTEGER AS k
      FROM s),
b AS (SELECT exp_group,
             CASE WHEN hi = lo THEN 1 ELSE least(floor(k * (ctr - lo) / (hi - lo)) + 1, k) END::INTEGER AS bin,
             lo, hi, k
      FROM v, k)
SELECT exp_group, bin, lo + (bin - 1) * (hi - lo) / k AS lower, COUNT(*) AS users
FROM b GROUP BY exp_group, bin, lo, hi, k
