-- system 1 rows without a country match, per upload day and locale prefix
SELECT date, substring(language, 1, 6) AS device_locale, COUNT(*) AS rows, COUNT(DISTINCT device_id) AS devices
FROM tracker_one_logs t
WHERE NOT EXISTS (SELECT 1 FROM geo_countries g WHERE g.device_locale = substring(t.language, 1, 6))
GROUP BY 1, 2
