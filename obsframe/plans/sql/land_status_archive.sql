-- Per land station and hour with fetched values: count and the first row's automation code (DuckDB).
WITH bridge AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id, max(validtime_to) AS last_to
  FROM wmo_station_identity GROUP BY ALL
),
dim AS (
  SELECT s.observation_master_id, s.position_id
  FROM series_context s
  WHERE s.platform = 'stationary'
),
fetched AS (
  SELECT b.station_key, v.time_tick AS obs_time, v.value_version_number,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         v.observation_master_id, v.observation_value, v.station_operating_mode
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id
  JOIN bridge b ON b.position_id = d.position_id AND b.last_to > v.time_tick
  WHERE v.real_time_store
    AND v.time_tick BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 23:00:00'
    AND date_trunc('hour', v.time_tick) = v.time_tick
    AND EXISTS (SELECT 1 FROM wmo_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
)
SELECT station_key, obs_time, count(*) AS n_values,
       max(station_operating_mode) FILTER (WHERE rn = 1) AS environment_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_key, obs_time
           ORDER BY value_version_number NULLS FIRST, valid_to NULLS FIRST, observation_master_id NULLS FIRST,
                    observation_value NULLS FIRST, station_operating_mode NULLS FIRST) AS rn
  FROM fetched
) GROUP BY ALL
