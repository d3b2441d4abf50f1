-- one text per vacancy item: requirement followed by responsibility
WITH 
it AS (SELECT response_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item FROM vacancy_feeds),
tx AS (SELECT response_id, position::INTEGER AS position, item.id AS item_id, item.name AS name,
              item.snippet.requirement || item.snippet.responsibility AS text FROM it)
SELECT * FROM tx
