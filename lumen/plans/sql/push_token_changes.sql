-- system 1 devices with at least two distinct push tokens
WITH 
s1 AS (SELECT device_id AS external_did, event_type AS event_name, timezone('UTC', event_time) AS event_datetime,
              user_properties || event_properties AS event_json, date,
              CASE WHEN json_valid(user_properties) THEN json_extract_string(user_properties, '$.registration_id') END AS push_token,
              idfa AS ios_ifa, user_id AS external_profile_id, application_id AS external_app_id,
              external_system, right(external_system, 1) AS internal_app_id,
              g.country_iso_code, substring(t.language, 1, 6) AS device_locale
       FROM tracker_one_logs t JOIN geo_countries g ON g.device_locale = substring(t.language, 1, 6))
SELECT external_did, COUNT(DISTINCT push_token) AS tokens, MIN(event_datetime) AS first_seen,
       arg_max(push_token, struct_pack(t := event_datetime, v := push_token)) AS last_token
FROM s1 WHERE push_token IS NOT NULL GROUP BY external_did HAVING COUNT(DISTINCT push_token) >= 2
