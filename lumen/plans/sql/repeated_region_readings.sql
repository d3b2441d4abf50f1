-- (subject, code, year, month) stored at least twice, and whether values disagree
SELECT subject, code, year, month, COUNT(*) AS copies, COUNT(DISTINCT value) AS distinct_values,
       MIN(value) AS min_value, MAX(value) AS max_value, COUNT(DISTINCT value) > 1 AS conflicting
FROM region_stats GROUP BY subject, code, year, month HAVING COUNT(*) >= 2
