WITH logs AS (
  SELECT '1' AS internal_app_id, device_id AS external_did, event_time AS t,
         json_extract_string(try_cast(user_properties AS JSON), '$.registration_id') AS push_token, idfa AS ios_ifa,
         user_id AS external_profile_id, application_id AS external_app_id
  FROM tracker_one_logs JOIN geo_countries ON substr(language, 1, 6) = geo_countries.device_locale
  UNION ALL
  SELECT '2', uniq_device_id, event_datetime, uniq_device_id, ios_ifa, profile_id, application_id FROM tracker_two_logs
), instants AS (
  SELECT internal_app_id, external_did, t, max(push_token) AS a, max(ios_ifa) AS b, max(external_profile_id) AS c,
         max(external_app_id) AS d FROM logs GROUP BY ALL
), states AS (
  SELECT internal_app_id, external_did, t,
         struct_pack(a := last_value(a IGNORE NULLS) OVER w, b := last_value(b IGNORE NULLS) OVER w,
                     c := last_value(c IGNORE NULLS) OVER w, d := last_value(d IGNORE NULLS) OVER w) AS state
  FROM instants WINDOW w AS (PARTITION BY internal_app_id, external_did ORDER BY t ROWS UNBOUNDED PRECEDING)
), changes AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY internal_app_id, external_did ORDER BY t) = 1
       OR state::VARCHAR IS DISTINCT FROM lag(state::VARCHAR) OVER (PARTITION BY internal_app_id, external_did ORDER BY t)
)
SELECT internal_app_id, external_did, t AS valid_from,
       lead(t) OVER (PARTITION BY internal_app_id, external_did ORDER BY t) AS valid_to, state.a AS push_token,
       state.b AS ios_ifa, state.c AS external_profile_id, state.d AS external_app_id
FROM changes
