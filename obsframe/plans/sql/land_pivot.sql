-- Temperature and wind speed per land station with values at 2025-02-01 12:00, first matching rule only (DuckDB).
WITH params AS (SELECT TIMESTAMP '2025-02-01 12:00:00' AS t),
keys AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key
  FROM wmo_station_identity
),
prov AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
  FROM wmo_station_identity, params WHERE validtime_to > t
),
dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id, s.observation_sampling_time_s,
         p.parameter_unit AS unit, f.statistics_formula_name AS stat,
         lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary'
),
vals AS (
  SELECT v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.observation_value,
         v.value_version_number, v.station_operating_mode,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         d.position_id, d.parameter_id, d.observation_sampling_time_s, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id, params
  WHERE v.time_tick = params.t AND v.real_time_store
),
fetched AS (
  SELECT p.station_key, vals.* FROM vals JOIN prov p ON p.position_id = vals.position_id
  WHERE EXISTS (SELECT 1 FROM wmo_station_identity i
                WHERE i.position_id = vals.position_id
                  AND i.validtime_from <= vals.time_tick AND vals.time_tick <= i.validtime_to)
),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 2
    END AS rule_order,
    CASE WHEN unit = 'kelvin' THEN observation_value - 273.15
         WHEN unit = 'pascal' THEN observation_value / 100
         ELSE observation_value END AS dv
  FROM fetched
),
ranked AS (
  SELECT station_key, rule_order, dv,
         row_number() OVER (PARTITION BY station_key, rule_order
           ORDER BY value_version_number DESC, valid_to DESC, observation_master_id DESC, dv DESC) AS rn
  FROM matched WHERE rule_order IS NOT NULL AND dv IS NOT NULL
)
SELECT s.station_key,
       max(CASE WHEN r.rule_order = 1 THEN r.dv END) AS temperature,
       max(CASE WHEN r.rule_order = 2 THEN r.dv END) AS wind_speed
FROM (SELECT DISTINCT station_key FROM fetched) s
LEFT JOIN ranked r ON r.station_key = s.station_key AND r.rn = 1
GROUP BY s.station_key
