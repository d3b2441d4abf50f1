-- cleaned tokens of each vacancy item text, in order
WITH 
it AS (SELECT response_id, generate_subscripts(items, 1) - 1 AS position, unnest(items) AS item FROM vacancy_feeds),
tx AS (SELECT response_id, position::INTEGER AS position, item.id AS item_id, item.name AS name,
              item.snippet.requirement || item.snippet.responsibility AS text FROM it),
tl AS (SELECT response_id, position,
              list_filter(list_transform(regexp_extract_all(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(text, '<highlighttext>', ''), '</highlighttext>', ''), 'данных', ''), 'и', ''), 'Знане', ''), 'в', ''), 'с', ''), 'опыт', ''), 'для', ''), 'таттк', ''), 'облат', ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x)),
                          lambda x: length(x) >= 2) AS toks
       FROM tx WHERE text IS NOT NULL),
tk AS (SELECT response_id, position, (generate_subscripts(toks, 1) - 1)::INTEGER AS token_no, unnest(toks) AS token FROM tl)
SELECT * FROM tk
