WITH 
s1 AS (SELECT device_id AS external_did, event_type AS event_name, timezone('UTC', event_time) AS event_datetime,
              user_properties || event_properties AS event_json, date,
              CASE WHEN json_valid(user_properties) THEN json_extract_string(user_properties, '$.registration_id') END AS push_token,
              idfa AS ios_ifa, user_id AS external_profile_id, application_id AS external_app_id,
              external_system, right(external_system, 1) AS internal_app_id,
              g.country_iso_code, substring(t.language, 1, 6) AS device_locale
       FROM tracker_one_logs t JOIN geo_countries g ON g.device_locale = substring(t.language, 1, 6)),
s2 AS (SELECT uniq_device_id AS external_did, event_name, timezone('UTC', event_datetime) AS event_datetime,
              event_json, date, uniq_device_id AS push_token, ios_ifa, profile_id AS external_profile_id,
              application_id AS external_app_id, external_system, right(external_system, 1) AS internal_app_id,
              country_iso_code, device_locale
       FROM tracker_two_logs),
p AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2),
t AS (SELECT internal_app_id, external_did, MIN(event_datetime) AS t_first, MAX(event_datetime) AS t_last,
             MAX(date) AS t_date, arg_max(push_token, struct_pack(t := event_datetime, v := push_token)) FILTER (WHERE push_token IS NOT NULL) AS t_push_token, arg_max(ios_ifa, struct_pack(t := event_datetime, v := ios_ifa)) FILTER (WHERE ios_ifa IS NOT NULL) AS t_ios_ifa, arg_max(external_profile_id, struct_pack(t := event_datetime, v := external_profile_id)) FILTER (WHERE external_profile_id IS NOT NULL) AS t_external_profile_id, arg_max(external_app_id, struct_pack(t := event_datetime, v := external_app_id)) FILTER (WHERE external_app_id IS NOT NULL) AS t_external_app_id
      FROM p GROUP BY 1, 2)
SELECT COALESCE(t.internal_app_id, d.internal_app_id) AS internal_app_id,
       COALESCE(t.external_did, d.external_did) AS external_did,
       COALESCE(t_date, d.date) AS date,
       least(t_first, timezone('UTC', d.first_event_datetime)) AS first_event_datetime,
       greatest(t_last, timezone('UTC', d.last_event_datetime)) AS last_event_datetime,
       COALESCE(t_push_token, d.push_token) AS push_token, COALESCE(t_ios_ifa, d.ios_ifa) AS ios_ifa, COALESCE(t_external_profile_id, d.external_profile_id) AS external_profile_id, COALESCE(t_external_app_id, d.external_app_id) AS external_app_id
FROM t FULL JOIN device_snapshots d ON t.internal_app_id = d.internal_app_id AND t.external_did = d.external_did
