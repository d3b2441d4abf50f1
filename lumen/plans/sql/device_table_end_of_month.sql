-- system 1 device table after daily updates 2024-04-01 .. 2024-04-30 from the snapshot
WITH 
s1 AS (SELECT device_id AS external_did, event_type AS event_name, timezone('UTC', event_time) AS event_datetime,
              user_properties || event_properties AS event_json, date,
              CASE WHEN json_valid(user_properties) THEN json_extract_string(user_properties, '$.registration_id') END AS push_token,
              idfa AS ios_ifa, user_id AS external_profile_id, application_id AS external_app_id,
              external_system, right(external_system, 1) AS internal_app_id,
              g.country_iso_code, substring(t.language, 1, 6) AS device_locale
       FROM tracker_one_logs t JOIN geo_countries g ON g.device_locale = substring(t.language, 1, 6)), today AS (SELECT * FROM s1 WHERE date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
                     AND event_name IS NOT NULL),
t AS (SELECT external_did, MIN(event_datetime) AS t_first, MAX(event_datetime) AS t_last, arg_max(push_token, struct_pack(d := date, t := event_datetime, v := push_token)) FILTER (WHERE push_token IS NOT NULL) AS t_push_token, arg_max(ios_ifa, struct_pack(d := date, t := event_datetime, v := ios_ifa)) FILTER (WHERE ios_ifa IS NOT NULL) AS t_ios_ifa, arg_max(external_profile_id, struct_pack(d := date, t := event_datetime, v := external_profile_id)) FILTER (WHERE external_profile_id IS NOT NULL) AS t_external_profile_id, arg_max(external_app_id, struct_pack(d := date, t := event_datetime, v := external_app_id)) FILTER (WHERE external_app_id IS NOT NULL) AS t_external_app_id
      FROM today GROUP BY external_did),
p AS (SELECT * FROM device_snapshots WHERE internal_app_id = '1')
SELECT COALESCE(t.external_did, p.external_did) AS external_did, DATE '2024-04-30' AS date,
       least(t_first, timezone('UTC', p.first_event_datetime)) AS first_event_datetime,
       greatest(t_last, timezone('UTC', p.last_event_datetime)) AS last_event_datetime,
       COALESCE(t_push_token, p.push_token) AS push_token, COALESCE(t_ios_ifa, p.ios_ifa) AS ios_ifa, COALESCE(t_external_profile_id, p.external_profile_id) AS external_profile_id, COALESCE(t_external_app_id, p.external_app_id) AS external_app_id, '1' AS internal_app_id
FROM t FULL JOIN p ON t.external_did = p.external_did
