SELECT hour, rank::INT AS rank, post_id, likers FROM (
  SELECT date_trunc('hour', time) AS hour, post_id, count(DISTINCT user_id) AS likers,
         row_number() OVER (PARTITION BY date_trunc('hour', time) ORDER BY count(DISTINCT user_id) DESC, post_id) AS rank
  FROM feed_actions WHERE action = 'like' GROUP BY 1, 2)
WHERE rank <= 10
