-- Counts per value table: rows, orphans, repeated rows, superseded versions and NULL values (DuckDB).
SELECT 'stationary_observation_value' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE s.platform IS DISTINCT FROM 'stationary') AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stationary_observation_value)) AS duplicate_rows,
       count(*) FILTER (WHERE v.value_version_number < v.top) AS corrected_rows,
       count(*) FILTER (WHERE v.observation_value IS NULL) AS null_values
FROM (SELECT *, max(value_version_number) OVER (PARTITION BY observation_master_id, time_tick, offset_from_time_tick_s) AS top
      FROM stationary_observation_value) v
LEFT JOIN series_context s ON s.observation_master_id = v.observation_master_id
UNION ALL
SELECT 'ship_observation_value' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE s.platform IS DISTINCT FROM 'ship') AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ship_observation_value)) AS duplicate_rows,
       count(*) FILTER (WHERE v.value_version_number < v.top) AS corrected_rows,
       count(*) FILTER (WHERE v.observation_value IS NULL) AS null_values
FROM (SELECT *, max(value_version_number) OVER (PARTITION BY observation_master_id, time_tick, offset_from_time_tick_s) AS top
      FROM ship_observation_value) v
LEFT JOIN series_context s ON s.observation_master_id = v.observation_master_id
UNION ALL
SELECT 'aerosond_observation_value' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE s.platform IS DISTINCT FROM 'aerosond') AS orphan_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aerosond_observation_value)) AS duplicate_rows,
       count(*) FILTER (WHERE v.value_version_number < v.top) AS corrected_rows,
       count(*) FILTER (WHERE v.observation_value IS NULL) AS null_values
FROM (SELECT *, max(value_version_number) OVER (PARTITION BY observation_master_id, time_tick, offset_from_time_tick_s) AS top
      FROM aerosond_observation_value) v
LEFT JOIN series_context s ON s.observation_master_id = v.observation_master_id
