WITH m AS (
  SELECT exp_group, EXISTS (
    SELECT 1 FROM dialog_messages r
    WHERE r.user_id = a.reciever_id AND r.reciever_id = a.user_id
      AND r.time > a.time AND r.time <= a.time + INTERVAL 24 HOUR) AS answered
  FROM dialog_messages a WHERE reciever_id IS NOT NULL
)
SELECT exp_group, count(*) AS messages, count(*) FILTER (answered) AS answered,
       count(*) FILTER (answered) / count(*) AS reply_rate
FROM m GROUP BY exp_group
