-- Every land station at 2025-02-01 12:00 with its latest parameter-1 value in kelvin, else padded (DuckDB).
WITH params AS (SELECT TIMESTAMP '2025-02-01 12:00:00' AS t),
keys AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key
  FROM wmo_station_identity
),
prov AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
  FROM wmo_station_identity, params WHERE validtime_to > t
),
ranked AS (
  SELECT p.station_key, v.observation_value,
         row_number() OVER (PARTITION BY p.station_key
           ORDER BY value_version_number DESC, v.offset_from_time_tick_s ASC, v.observation_master_id DESC, observation_value DESC) AS rn
  FROM stationary_observation_value v
  JOIN series_context s ON s.observation_master_id = v.observation_master_id
  JOIN prov p ON p.position_id = s.position_id, params
  WHERE v.time_tick = params.t AND s.platform = 'stationary' AND s.parameter_id = 1 AND v.observation_value IS NOT NULL
)
SELECT k.station_key, params.t AS obs_time, r.station_key IS NOT NULL AS has_data, r.observation_value AS temperature
FROM keys k CROSS JOIN params
LEFT JOIN ranked r ON r.station_key = k.station_key AND r.rn = 1
