-- Land and ship values filed under each whole hour of 2025-01-01 .. 2025-03-31 (DuckDB).
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS t
)
SELECT 'stationary' AS source, time_tick AS obs_time, observation_master_id, offset_from_time_tick_s, observation_value
FROM stationary_observation_value WHERE time_tick IN (SELECT t FROM times)
UNION ALL
SELECT 'ship', time_tick, observation_master_id, offset_from_time_tick_s, observation_value
FROM ship_observation_value WHERE time_tick IN (SELECT t FROM times)
