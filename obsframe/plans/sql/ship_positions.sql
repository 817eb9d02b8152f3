-- Position of every ship with values at 2025-02-01 12:00: that of its first fetched value (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.sender_id
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'ship'
),
fetched AS (
  SELECT p.station_key, v.value_version_number, v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         v.observation_master_id, v.observation_value, v.station_operating_mode,
         CAST(round(CAST(v.lat AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(v.lon AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon
  FROM ship_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id
  JOIN (SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender) p ON p.sender_id = d.sender_id
  WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_key
    ORDER BY value_version_number, valid_to, observation_master_id, observation_value NULLS FIRST,
             station_operating_mode NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST) AS rn
  FROM fetched
)
SELECT station_key, lat, lon FROM ranked WHERE rn = 1
