WITH rows_ AS (
  SELECT CASE action WHEN 'view' THEN 'views' WHEN 'like' THEN 'likes' END AS metric, time,
         gender, age, country, city, os, source, exp_group FROM feed_actions
  UNION ALL
  SELECT 'messages', time, gender, age, country, city, os, source, exp_group
  FROM message_actions WHERE reciever_id IS NOT NULL
), slots AS (
  SELECT *, time >= TIMESTAMP '2024-04-30' AS now FROM rows_
  WHERE metric IS NOT NULL AND (time >= TIMESTAMP '2024-04-30 17:45' AND time < TIMESTAMP '2024-04-30 18:00'
                             OR time >= TIMESTAMP '2024-04-29 17:45' AND time < TIMESTAMP '2024-04-29 18:00')
), sliced AS (
  SELECT metric, now, 'gender' AS dimension, gender::VARCHAR AS dimension_value FROM slots
  UNION ALL SELECT metric, now, 'age', age::VARCHAR FROM slots
  UNION ALL SELECT metric, now, 'country', country FROM slots
  UNION ALL SELECT metric, now, 'city', city FROM slots
  UNION ALL SELECT metric, now, 'os', os FROM slots
  UNION ALL SELECT metric, now, 'source', source FROM slots
  UNION ALL SELECT metric, now, 'exp_group', exp_group::VARCHAR FROM slots
), counts AS (
  SELECT metric, dimension, dimension_value, count(*) FILTER (now) AS current_value,
         count(*) FILTER (NOT now) AS previous_value FROM sliced GROUP BY ALL
), totals AS (
  SELECT metric, count(*) FILTER (now) - count(*) FILTER (NOT now) AS total FROM slots GROUP BY metric
)
SELECT metric, dimension, dimension_value, current_value, previous_value,
       current_value - previous_value AS change, (current_value - previous_value) / nullif(total, 0) AS share_of_change
FROM counts JOIN totals USING (metric)
