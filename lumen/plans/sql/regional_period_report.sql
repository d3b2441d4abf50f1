-- code 10.51.1, March 2024: district and country slices with deltas, labels and flags
WITH 
f AS (SELECT *, (month = 3 AND year = 2024) AS s1, (month = 2 AND year = 2024) AS s2,
             (month = 2 AND year = 2023) AS s3, (year = 2024) AS s4, (year = 2023) AS s5
      FROM region_stats WHERE code = '10.51.1'),
v AS (SELECT district, CASE WHEN COUNT(*) FILTER (WHERE s1) > 0 THEN round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s1), 0), 0)::BIGINT END AS value_1, CASE WHEN COUNT(*) FILTER (WHERE s2) > 0 THEN round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s2), 0), 0)::BIGINT END AS value_2, CASE WHEN COUNT(*) FILTER (WHERE s3) > 0 THEN round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s3), 0), 0)::BIGINT END AS value_3, CASE WHEN COUNT(*) FILTER (WHERE s4) > 0 THEN round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s4), 0), 0)::BIGINT END AS value_4, CASE WHEN COUNT(*) FILTER (WHERE s5) > 0 THEN round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s5), 0), 0)::BIGINT END AS value_5
      FROM f WHERE district IS NOT NULL AND (s1 OR s2 OR s3 OR s4 OR s5) GROUP BY district
      UNION ALL
      SELECT 'Российская Федерация' AS district, round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s1), 0), 0)::BIGINT AS value_1, round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s2), 0), 0)::BIGINT AS value_2, round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s3), 0), 0)::BIGINT AS value_3, round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s4), 0), 0)::BIGINT AS value_4, round_even(COALESCE(SUM(value::DECIMAL(20,4)) FILTER (WHERE s5), 0), 0)::BIGINT AS value_5 FROM f ),
x AS (SELECT *, CASE WHEN value_1 IS NULL OR value_2 IS NULL OR value_1 + value_2 = 0 THEN NULL ELSE round_even((value_1 - value_2)::DOUBLE / ((value_1 + value_2) / 2.0) * 100, 1) END AS delta_1, CASE WHEN value_1 IS NULL OR value_3 IS NULL OR value_1 + value_3 = 0 THEN NULL ELSE round_even((value_1 - value_3)::DOUBLE / ((value_1 + value_3) / 2.0) * 100, 1) END AS delta_2,
             CASE WHEN value_4 IS NULL OR value_5 IS NULL OR value_4 + value_5 = 0 THEN NULL ELSE round_even((value_4 - value_5)::DOUBLE / ((value_4 + value_5) / 2.0) * 100, 1) END AS delta_3 FROM v)
SELECT district, value_1, value_2, delta_1, CAST(delta_1 AS VARCHAR) || '%' AS label_1, CASE WHEN delta_1 IS NULL THEN NULL WHEN CAST(delta_1 AS VARCHAR) LIKE '-%' THEN 'red' ELSE 'green' END AS sign_1, value_3, delta_2, CAST(delta_2 AS VARCHAR) || '%' AS label_2, CASE WHEN delta_2 IS NULL THEN NULL WHEN CAST(delta_2 AS VARCHAR) LIKE '-%' THEN 'red' ELSE 'green' END AS sign_2,
       value_4, value_5, delta_3, CAST(delta_3 AS VARCHAR) || '%' AS label_3, CASE WHEN delta_3 IS NULL THEN NULL WHEN CAST(delta_3 AS VARCHAR) LIKE '-%' THEN 'red' ELSE 'green' END AS sign_3
FROM x
