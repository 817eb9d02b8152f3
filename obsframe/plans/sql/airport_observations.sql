-- Joined airport values for the 2025-02-01 11:50 report (tick 12:00) in canonical form, unconverted (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.platform, s.position_id, s.sender_id, s.parameter_id, s.observation_sampling_time_s,
         p.parameter_unit AS unit, f.statistics_formula_name AS stat,
         lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary'
),
prov AS (
  SELECT DISTINCT icao_code AS station_key, position_id
  FROM icao_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 11:50:00'
),
vals AS (
  SELECT v.*, v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, d.* EXCLUDE (observation_master_id)
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00' AND v.real_time_store
    AND v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND = TIMESTAMP '2025-02-01 11:50:00'
    AND EXISTS (SELECT 1 FROM icao_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
)
SELECT p.station_key, v.position_id AS provider_id, v.observation_master_id, v.parameter_id, v.level_type,
       v.level_from, v.stat AS statistics_type, v.observation_value AS value, v.unit,
       v.value_version_number AS data_version,
       v.valid_to - v.observation_sampling_time_s * INTERVAL 1 SECOND AS valid_from, v.valid_to, v.valid_to AS ref_time
FROM vals v JOIN prov p ON p.position_id = v.position_id
