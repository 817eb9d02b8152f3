-- Surface values answering each :20 and :50 report time of 2025-01-01 .. 2025-03-31 (DuckDB).
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:20:00', TIMESTAMP '2025-03-31 23:50:00', INTERVAL 30 MINUTE)) AS t
)
SELECT t.t AS obs_time, v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.observation_value
FROM stationary_observation_value v
JOIN times t ON v.time_tick = date_trunc('hour', t.t) + INTERVAL 1 HOUR
            AND v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND = t.t
