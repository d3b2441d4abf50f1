-- users of every first-seen cohort on every later active day
WITH p AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
     c AS (SELECT user_id, MIN(d) AS cd FROM p GROUP BY user_id),
     cells AS (SELECT c.cd AS cohort_day, p.d AS day, COUNT(*) AS users FROM p JOIN c USING (user_id) GROUP BY 1, 2),
     sz AS (SELECT cd, COUNT(*) AS cohort_size FROM c GROUP BY cd)
SELECT cohort_day, day, users, cohort_size, users::DOUBLE / cohort_size AS retention
FROM cells JOIN sz ON cells.cohort_day = sz.cd
