-- Upper-air level rows of land stations with ticks within three hours of 2025-02-01 12:00 (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  WHERE s.platform = 'aerosond'
),
prov AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
  FROM wmo_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00'
)
SELECT p.station_key, v.observation_master_id, v.lat, v.lon, d.parameter_id, v.level_parameter_id + 1000 AS level_type,
       v.level_from, v.level_to, v.observation_value AS value,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, TIMESTAMP '2025-02-01 12:00:00' AS ref_time
FROM aerosond_observation_value v
JOIN dim d ON d.observation_master_id = v.observation_master_id
JOIN level_parameter lp ON lp.level_parameter_id = v.level_parameter_id
JOIN prov p ON p.position_id = d.position_id
WHERE v.time_tick BETWEEN TIMESTAMP '2025-02-01 09:00:00' AND TIMESTAMP '2025-02-01 15:00:00'
