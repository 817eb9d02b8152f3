-- Land and ship values at tick 2025-02-01 12:00 whose series id is listed; the list is every series (DuckDB).
WITH listed AS (SELECT DISTINCT observation_master_id FROM series_context)
SELECT 'stationary' AS source, observation_master_id, time_tick, offset_from_time_tick_s, observation_value
FROM stationary_observation_value
WHERE time_tick = TIMESTAMP '2025-02-01 12:00:00' AND observation_master_id IN (SELECT observation_master_id FROM listed)
UNION ALL
SELECT 'ship', observation_master_id, time_tick, offset_from_time_tick_s, observation_value
FROM ship_observation_value
WHERE time_tick = TIMESTAMP '2025-02-01 12:00:00' AND observation_master_id IN (SELECT observation_master_id FROM listed)
