-- system 2 raw rows in the prepared-log layout
WITH 
s2 AS (SELECT uniq_device_id AS external_did, event_name, timezone('UTC', event_datetime) AS event_datetime,
              event_json, date, uniq_device_id AS push_token, ios_ifa, profile_id AS external_profile_id,
              application_id AS external_app_id, external_system, right(external_system, 1) AS internal_app_id,
              country_iso_code, device_locale
       FROM tracker_two_logs)
SELECT external_did, event_name, event_datetime, event_json, date, push_token, ios_ifa, external_profile_id, external_app_id, external_system, internal_app_id, country_iso_code, device_locale FROM s2
