-- per day: rows, null and variant os spellings, impossible ages, users with two or more os values
WITH r AS (SELECT user_id, os, age, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
     m AS (SELECT day, COUNT(*) FILTER (WHERE n_os > 1) AS users_multi_os
           FROM (SELECT day, user_id, COUNT(DISTINCT os) AS n_os FROM r WHERE os IS NOT NULL GROUP BY 1, 2)
           GROUP BY day),
     d AS (SELECT day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE os IS NULL) AS rows_null_os,
                  COUNT(*) FILTER (WHERE os IS NOT NULL AND os NOT IN ('Android', 'iOS')) AS rows_variant_os,
                  COUNT(*) FILTER (WHERE age IS NOT NULL AND NOT (age BETWEEN 10 AND 100)) AS rows_bad_age
           FROM r GROUP BY day)
SELECT d.day, rows, rows_null_os, rows_variant_os, rows_bad_age, COALESCE(users_multi_os, 0) AS users_multi_os
FROM d LEFT JOIN m USING (day)
