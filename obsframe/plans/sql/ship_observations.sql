-- Joined ship values at 2025-02-01 12:00 with each row's own rounded position, unconverted (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.platform, s.position_id, s.sender_id, s.parameter_id, s.observation_sampling_time_s,
         p.parameter_unit AS unit, f.statistics_formula_name AS stat,
         lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'ship'
),
prov AS (SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender)
SELECT p.station_key, d.sender_id AS provider_id, v.observation_master_id,
       CAST(round(CAST(v.lat AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
       CAST(round(CAST(v.lon AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
       d.parameter_id, d.level_type, d.stat AS statistics_type, v.observation_value AS value, d.unit,
       v.value_version_number AS data_version,
       v.time_tick - (v.offset_from_time_tick_s + d.observation_sampling_time_s) * INTERVAL 1 SECOND AS valid_from,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS ref_time
FROM ship_observation_value v
JOIN dim d ON d.observation_master_id = v.observation_master_id
JOIN prov p ON p.sender_id = d.sender_id
WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00'
