-- system 1 raw rows with a country match, in the prepared-log layout
WITH 
s1 AS (SELECT device_id AS external_did, event_type AS event_name, timezone('UTC', event_time) AS event_datetime,
              user_properties || event_properties AS event_json, date,
              CASE WHEN json_valid(user_properties) THEN json_extract_string(user_properties, '$.registration_id') END AS push_token,
              idfa AS ios_ifa, user_id AS external_profile_id, application_id AS external_app_id,
              external_system, right(external_system, 1) AS internal_app_id,
              g.country_iso_code, substring(t.language, 1, 6) AS device_locale
       FROM tracker_one_logs t JOIN geo_countries g ON g.device_locale = substring(t.language, 1, 6))
SELECT external_did, event_name, event_datetime, event_json, date, push_token, ios_ifa, external_profile_id, external_app_id, external_system, internal_app_id, country_iso_code, device_locale FROM s1
