-- users of every first-seen cohort and acquisition source (that of the user's first row) on every later active day
WITH r AS (SELECT user_id, time, source, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
     f AS (SELECT user_id, MIN(time) AS t FROM r GROUP BY user_id),
     c AS (SELECT f.user_id, CAST(timezone('UTC', f.t) AS DATE) AS cd, MIN(r.source) AS src
           FROM f JOIN r ON r.user_id = f.user_id AND r.time = f.t GROUP BY f.user_id, f.t),
     p AS (SELECT DISTINCT user_id, d FROM r),
     cells AS (SELECT c.cd AS cohort_day, c.src AS source, p.d AS day, COUNT(*) AS users
               FROM p JOIN c USING (user_id) GROUP BY 1, 2, 3),
     sz AS (SELECT cd, src, COUNT(*) AS cohort_size FROM c GROUP BY cd, src)
SELECT cohort_day, source, day, CAST(day - cohort_day AS INTEGER) AS day_number, users, cohort_size,
       users::DOUBLE / cohort_size AS retention
FROM cells JOIN sz ON cells.cohort_day = sz.cd AND cells.source IS NOT DISTINCT FROM sz.src
