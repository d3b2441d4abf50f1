WITH actions AS (
  SELECT user_id, time, (action = 'view')::INT AS v, (action = 'like')::INT AS l, 0 AS m FROM feed_actions
  UNION ALL
  SELECT user_id, time, 0, 0, 1 FROM message_actions
), marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, true)::INT AS opens
  FROM actions
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       sum(v)::BIGINT AS views, sum(l)::BIGINT AS likes, sum(m)::BIGINT AS messages
FROM numbered GROUP BY user_id, session
