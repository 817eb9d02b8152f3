-- Surface value rows loaded through the real-time feed (DuckDB).
SELECT observation_master_id, time_tick, offset_from_time_tick_s, observation_value, value_version_number
FROM stationary_observation_value WHERE real_time_store
