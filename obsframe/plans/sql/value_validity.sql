-- Validity interval of every surface value with a stationary series (DuckDB).
SELECT v.observation_master_id, v.time_tick, CAST(v.offset_from_time_tick_s AS BIGINT) AS offset_s,
       CAST(s.observation_sampling_time_s AS BIGINT) AS sampling_s,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND - s.observation_sampling_time_s * INTERVAL 1 SECOND AS valid_from,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to
FROM stationary_observation_value v JOIN series_context s ON s.observation_master_id = v.observation_master_id
WHERE s.platform = 'stationary'
