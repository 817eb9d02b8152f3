-- Surface value rows whose series position has a land identity valid at the tick, both ends inclusive (DuckDB).
SELECT v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.observation_value,
       v.value_version_number, v.real_time_store
FROM stationary_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id
WHERE EXISTS (SELECT 1 FROM wmo_station_identity i
              WHERE i.position_id = s.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
