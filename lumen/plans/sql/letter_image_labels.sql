-- label (folder before the file name) and its 0-based index among sorted distinct labels, label 'I' excluded
WITH l AS (SELECT image_id, regexp_extract(origin, '([^/]+)/[^/]+$', 1) AS label FROM glyph_images),
     k AS (SELECT label, (ROW_NUMBER() OVER (ORDER BY label) - 1)::INTEGER AS label_index
           FROM (SELECT DISTINCT label FROM l WHERE label <> 'I'))
SELECT image_id, label, label_index FROM l JOIN k USING (label)
