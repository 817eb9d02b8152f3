-- Every land station at 2025-02-01 12:00: anything fetched, and the first fetched value's automation code (DuckDB).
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
ranked AS (
  SELECT station_key, station_operating_mode,
         row_number() OVER (PARTITION BY station_key
           ORDER BY value_version_number, valid_to, observation_master_id, observation_value NULLS FIRST,
                    station_operating_mode NULLS FIRST) AS rn
  FROM fetched
)
SELECT k.station_key, r.station_key IS NOT NULL AS has_data,
       CASE WHEN r.station_key IS NULL THEN 0 ELSE r.station_operating_mode END AS environment_id
FROM keys k LEFT JOIN ranked r ON r.station_key = k.station_key AND r.rn = 1
