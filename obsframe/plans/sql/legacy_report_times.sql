-- Report time of every station with fetched values by the legacy formulas: land tick minus sampling,
-- airports validity end minus sampling, ships validity end minus the offset once more (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.platform, s.position_id, s.sender_id, s.observation_sampling_time_s AS sampling
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
),
surface AS (
  SELECT v.*, v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, d.position_id, d.sampling
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE d.platform = 'stationary' AND v.real_time_store
),
land AS (
  SELECT 'WMO' AS station_type, p.station_key, v.value_version_number, v.valid_to,
         v.observation_master_id, v.observation_value, v.station_operating_mode, CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon,
         v.time_tick - v.sampling * INTERVAL 1 SECOND AS legacy
  FROM (SELECT * FROM surface WHERE time_tick = TIMESTAMP '2025-02-01 12:00:00') v
  JOIN (SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
        FROM wmo_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00') p ON p.position_id = v.position_id
  WHERE EXISTS (SELECT 1 FROM wmo_station_identity i WHERE i.position_id = v.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
airport AS (
  SELECT 'ICAO', p.station_key, v.value_version_number, v.valid_to, v.observation_master_id, v.observation_value,
         v.station_operating_mode, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         v.valid_to - v.sampling * INTERVAL 1 SECOND
  FROM surface v
  JOIN (SELECT DISTINCT icao_code AS station_key, position_id FROM icao_station_identity
        WHERE validtime_to > TIMESTAMP '2025-02-01 11:50:00') p ON p.position_id = v.position_id
  WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00' AND v.valid_to = TIMESTAMP '2025-02-01 11:50:00'
    AND EXISTS (SELECT 1 FROM icao_station_identity i WHERE i.position_id = v.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
ship AS (
  SELECT 'SHIP', p.station_key, v.value_version_number, v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND,
         v.observation_master_id, v.observation_value, v.station_operating_mode,
         CAST(round(CAST(v.lat AS DECIMAL(18, 6)), 2) AS DOUBLE), CAST(round(CAST(v.lon AS DECIMAL(18, 6)), 2) AS DOUBLE),
         v.time_tick - 2 * v.offset_from_time_tick_s * INTERVAL 1 SECOND
  FROM ship_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id AND d.platform = 'ship'
  JOIN (SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender) p ON p.sender_id = d.sender_id
  WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00'
),
rows_ AS (
  SELECT station_type, station_key, value_version_number, valid_to, observation_master_id, observation_value,
         station_operating_mode, lat, lon, legacy FROM land
  UNION ALL SELECT * FROM airport
  UNION ALL SELECT * FROM ship
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_type, station_key
    ORDER BY value_version_number, valid_to, observation_master_id, observation_value NULLS FIRST,
             station_operating_mode NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rn
  FROM rows_
)
SELECT station_type, station_key, legacy AS report_time FROM ranked WHERE rn = 1
