-- Upper-air rows paired with every synoptic time of 2025-01-01 .. 2025-03-31 within 3 h of the tick (DuckDB).
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 18:00:00', INTERVAL 6 HOUR)) AS t
)
SELECT t.t AS ref_time, v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.level_from, v.observation_value
FROM aerosond_observation_value v
JOIN times t ON v.time_tick BETWEEN t.t - INTERVAL 3 HOUR AND t.t + INTERVAL 3 HOUR
