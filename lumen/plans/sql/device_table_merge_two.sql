-- system 2 device table of 2024-04-01 from that day's rows and the 2024-03-31 snapshot
WITH 
s2 AS (SELECT uniq_device_id AS external_did, event_name, timezone('UTC', event_datetime) AS event_datetime,
              event_json, date, uniq_device_id AS push_token, ios_ifa, profile_id AS external_profile_id,
              application_id AS external_app_id, external_system, right(external_system, 1) AS internal_app_id,
              country_iso_code, device_locale
       FROM tracker_two_logs), today AS (SELECT * FROM s2 WHERE date = DATE '2024-04-01'),
t AS (SELECT external_did, MIN(event_datetime) AS t_first, MAX(event_datetime) AS t_last, arg_max(push_token, struct_pack(t := event_datetime, v := push_token)) FILTER (WHERE push_token IS NOT NULL) AS t_push_token, arg_max(ios_ifa, struct_pack(t := event_datetime, v := ios_ifa)) FILTER (WHERE ios_ifa IS NOT NULL) AS t_ios_ifa, arg_max(external_profile_id, struct_pack(t := event_datetime, v := external_profile_id)) FILTER (WHERE external_profile_id IS NOT NULL) AS t_external_profile_id, arg_max(external_app_id, struct_pack(t := event_datetime, v := external_app_id)) FILTER (WHERE external_app_id IS NOT NULL) AS t_external_app_id
      FROM today GROUP BY external_did),
p AS (SELECT * FROM device_snapshots WHERE internal_app_id = '2')
SELECT COALESCE(t.external_did, p.external_did) AS external_did, DATE '2024-04-01' AS date,
       least(t_first, timezone('UTC', p.first_event_datetime)) AS first_event_datetime,
       greatest(t_last, timezone('UTC', p.last_event_datetime)) AS last_event_datetime,
       COALESCE(t_push_token, p.push_token) AS push_token, COALESCE(t_ios_ifa, p.ios_ifa) AS ios_ifa, COALESCE(t_external_profile_id, p.external_profile_id) AS external_profile_id, COALESCE(t_external_app_id, p.external_app_id) AS external_app_id, '2' AS internal_app_id
FROM t FULL JOIN p ON t.external_did = p.external_did
