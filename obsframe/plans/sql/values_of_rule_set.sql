-- Surface value rows whose series parameter is one of the rule set's {1, 4, 8, 9} (DuckDB).
SELECT v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.observation_value, s.parameter_id
FROM stationary_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id
WHERE s.parameter_id IN (1, 4, 8, 9)
