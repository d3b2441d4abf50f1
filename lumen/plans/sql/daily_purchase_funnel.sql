WITH e AS (
  SELECT DISTINCT application_id, uniq_device_id AS device, event_datetime::DATE AS day, event_name AS name, event_datetime AS t
  FROM tracker_two_logs WHERE event_name IN ('session_start', 'view_item', 'add_to_cart', 'checkout')
), s1 AS (
  SELECT application_id, device, day, min(t) AS t FROM e WHERE name = 'session_start' GROUP BY ALL
), s2 AS (
  SELECT application_id, device, day, min(e.t) AS t FROM e JOIN s1 USING (application_id, device, day)
  WHERE name = 'view_item' AND e.t > s1.t GROUP BY ALL
), s3 AS (
  SELECT application_id, device, day, min(e.t) AS t FROM e JOIN s2 USING (application_id, device, day)
  WHERE name = 'add_to_cart' AND e.t > s2.t GROUP BY ALL
), s4 AS (
  SELECT application_id, device, day, min(e.t) AS t FROM e JOIN s3 USING (application_id, device, day)
  WHERE name = 'checkout' AND e.t > s3.t GROUP BY ALL
), reached AS (
  SELECT *, 1 AS step FROM s1 UNION ALL SELECT *, 2 FROM s2 UNION ALL SELECT *, 3 FROM s3 UNION ALL SELECT *, 4 FROM s4
), steps (step, event_name) AS (
  VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'checkout')
), days AS (
  SELECT application_id, day, count(*) AS starts FROM s1 GROUP BY ALL
)
SELECT d.application_id, d.day, s.step, s.event_name, count(r.device) AS devices,
       count(r.device) / any_value(d.starts) AS share_of_start
FROM days d CROSS JOIN steps s
LEFT JOIN reached r ON r.application_id = d.application_id AND r.day = d.day AND r.step = s.step
GROUP BY ALL
