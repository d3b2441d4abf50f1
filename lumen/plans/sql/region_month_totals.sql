-- monthly totals per code and district, and per code for the whole country
SELECT code, district, year, month, COALESCE(SUM(value), 0) AS total, COUNT(*) AS rows
FROM region_stats WHERE district IS NOT NULL GROUP BY code, district, year, month
UNION ALL
SELECT code, 'Российская Федерация', year, month, COALESCE(SUM(value), 0), COUNT(*)
FROM region_stats GROUP BY code, year, month
