-- Upper-air profiles of every land station at 00, 06, 12 and 18 h of 2025-02-01 (DuckDB).
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-02-01 00:00:00', TIMESTAMP '2025-02-01 18:00:00', INTERVAL 6 HOUR)) AS t
),
land_id AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id, validtime_to
  FROM wmo_station_identity
),
keys AS (SELECT DISTINCT station_key FROM land_id),
bridge AS (SELECT station_key, position_id, max(validtime_to) AS last_to FROM land_id GROUP BY ALL),
dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id, p.parameter_unit AS unit
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  WHERE s.platform = 'aerosond'
),
vals AS (
  SELECT tm.t AS obs_time, v.observation_value, v.level_from, v.level_to, v.lat, v.lon,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         lp.level_parameter_id + 1000 AS level_type, d.position_id, d.parameter_id, d.unit
  FROM aerosond_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id
  JOIN level_parameter lp ON lp.level_parameter_id = v.level_parameter_id
  JOIN times tm ON v.time_tick BETWEEN tm.t - INTERVAL 3 HOUR AND tm.t + INTERVAL 3 HOUR
),
fetched AS (
  SELECT b.station_key, vals.* FROM vals JOIN bridge b ON b.position_id = vals.position_id AND b.last_to > vals.obs_time
),
rules AS (
  SELECT * FROM (VALUES (1, 'temperature', 1, 1100, NULL::DOUBLE, NULL::DOUBLE),
                        (2, 'wind_speed', 4, 1100, NULL::DOUBLE, NULL::DOUBLE),
                        (3, 'temperature_500', 1, 1100, 50000.0, 50000.0)) r(rule_order, name, pid, lt, lf, lto)
),
matched AS (
  SELECT f.*, r.rule_order, r.name,
         CASE WHEN unit = 'kelvin' THEN observation_value / 1 + -273.15
              WHEN unit = 'pascal' THEN observation_value / 100 + 0
              ELSE observation_value END AS dv
  FROM fetched f JOIN rules r ON r.pid = f.parameter_id AND r.lt = f.level_type
   AND (r.lf IS NULL OR r.lf = f.level_from) AND (r.lto IS NULL OR r.lto = f.level_to)
),
levels AS (
  SELECT station_key, obs_time,
         list({'rule_order': rule_order, 'name': name, 'level_from': level_from, 'value': dv,
               'valid_to': valid_to, 'lat': lat, 'lon': lon}
              ORDER BY rule_order NULLS FIRST, level_from NULLS FIRST, valid_to NULLS FIRST, dv NULLS FIRST,
                       name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS levels
  FROM matched GROUP BY ALL
),
head AS (SELECT station_key, obs_time, count(*) AS n FROM fetched GROUP BY ALL)
SELECT k.station_key, tm.t AS obs_time, coalesce(h.n, 0) > 0 AS has_data, coalesce(l.levels, []) AS levels
FROM keys k CROSS JOIN times tm
LEFT JOIN head h ON h.station_key = k.station_key AND h.obs_time = tm.t
LEFT JOIN levels l ON l.station_key = k.station_key AND l.obs_time = tm.t
