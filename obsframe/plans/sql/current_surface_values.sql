-- One current value per surface address: highest version, then greatest non-null value (DuckDB).
SELECT observation_master_id, time_tick, offset_from_time_tick_s,
       max(value_version_number) AS value_version_number,
       max(observation_value) FILTER (WHERE value_version_number = top) AS observation_value,
       bool_or(real_time_store) FILTER (WHERE value_version_number = top) AS real_time_store,
       count(*) AS n_rows
FROM (SELECT *, max(value_version_number) OVER (PARTITION BY observation_master_id, time_tick, offset_from_time_tick_s) AS top
      FROM stationary_observation_value)
GROUP BY observation_master_id, time_tick, offset_from_time_tick_s
