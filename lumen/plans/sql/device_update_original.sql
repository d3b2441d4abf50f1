-- grouped non-null-event rows, then snapshot values for each null-event row of a known device
WITH 
s1 AS (SELECT device_id AS external_did, event_type AS event_name, timezone('UTC', event_time) AS event_datetime,
              user_properties || event_properties AS event_json, date,
              CASE WHEN json_valid(user_properties) THEN json_extract_string(user_properties, '$.registration_id') END AS push_token,
              idfa AS ios_ifa, user_id AS external_profile_id, application_id AS external_app_id,
              external_system, right(external_system, 1) AS internal_app_id,
              g.country_iso_code, substring(t.language, 1, 6) AS device_locale
       FROM tracker_one_logs t JOIN geo_countries g ON g.device_locale = substring(t.language, 1, 6)), today AS (SELECT * FROM s1 WHERE date = DATE '2024-04-01')
SELECT external_did, DATE '2024-04-01' AS date, MIN(event_datetime) AS first_event_datetime,
       MAX(event_datetime) AS last_event_datetime, MAX(push_token) AS push_token, MAX(ios_ifa) AS ios_ifa,
       MAX(external_profile_id) AS external_profile_id, MAX(external_app_id) AS external_app_id,
       '1' AS internal_app_id
FROM today WHERE event_name IS NOT NULL GROUP BY external_did
UNION ALL
SELECT p.external_did, DATE '2024-04-01', timezone('UTC', p.first_event_datetime), timezone('UTC', p.last_event_datetime),
       p.push_token, p.ios_ifa, p.external_profile_id, p.external_app_id, '1'
FROM today JOIN device_snapshots p ON p.external_did = today.external_did AND p.internal_app_id = '1'
WHERE today.event_name IS NULL
