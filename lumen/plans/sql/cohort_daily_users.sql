-- daily distinct users of the cohort first seen on 2024-04-01, up to 2024-04-30
WITH f AS (SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
     c AS (SELECT user_id, MIN(d) AS cohort_day FROM f GROUP BY user_id)
SELECT f.d AS day, COUNT(DISTINCT f.user_id) AS users
FROM f JOIN c USING (user_id)
WHERE c.cohort_day = DATE '2024-04-01' AND f.d BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
GROUP BY f.d
