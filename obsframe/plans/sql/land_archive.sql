-- Land snapshots with data for every whole hour of 2025-01-01 .. 2025-03-31: temperature, pressure,
-- hourly rain and wind speed (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id, s.observation_sampling_time_s,
         p.parameter_unit AS unit, f.statistics_formula_name AS stat,
         lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary'
),
vals AS (
  SELECT v.observation_master_id, v.time_tick, v.offset_from_time_tick_s, v.observation_value, v.value_version_number,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, d.*
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE v.real_time_store AND date_trunc('hour', v.time_tick) = v.time_tick
    AND v.time_tick BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 23:00:00'
    AND EXISTS (SELECT 1 FROM wmo_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
key_positions AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
  FROM wmo_station_identity
),
fetched AS (
  SELECT k.station_key, vals.* EXCLUDE (position_id) FROM vals JOIN key_positions k ON k.position_id = vals.position_id
  WHERE EXISTS (SELECT 1 FROM wmo_station_identity i
                WHERE CAST(i.wmo_block_number * 1000 + i.wmo_station_number AS VARCHAR) = k.station_key
                  AND i.position_id = k.position_id AND i.validtime_to > vals.time_tick)
),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 8 AND level_type = 1104 AND level_from = 0 AND level_to = 0 AND stat = 'Instantaneous' THEN 2
      WHEN parameter_id = 9 AND level_type = 1006 AND level_from = 0 AND level_to = 0 AND stat = 'Sum'
           AND offset_from_time_tick_s = 0 AND observation_sampling_time_s = 3600 THEN 3
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 4
    END AS rule_order,
    CASE WHEN unit = 'kelvin' THEN observation_value - 273.15
         WHEN unit = 'pascal' THEN observation_value / 100
         ELSE observation_value END AS dv
  FROM fetched
),
ranked AS (
  SELECT station_key, time_tick, rule_order, dv,
         row_number() OVER (PARTITION BY station_key, time_tick, rule_order
           ORDER BY value_version_number DESC, valid_to DESC, observation_master_id DESC, dv DESC) AS rn
  FROM matched WHERE rule_order IS NOT NULL AND dv IS NOT NULL
),
cells AS (
  SELECT station_key, time_tick,
    max(CASE WHEN rule_order = 1 THEN dv END) AS temperature,
    max(CASE WHEN rule_order = 2 THEN dv END) AS pressure,
    max(CASE WHEN rule_order = 3 THEN dv END) AS rain_1h,
    max(CASE WHEN rule_order = 4 THEN dv END) AS wind_speed
  FROM ranked WHERE rn = 1 GROUP BY station_key, time_tick
),
head AS (SELECT station_key, time_tick, min(valid_to) AS report_time FROM fetched GROUP BY station_key, time_tick)
SELECT h.station_key, h.time_tick AS obs_time, h.report_time, c.temperature, c.pressure, c.rain_1h, c.wind_speed
FROM head h LEFT JOIN cells c ON c.station_key = h.station_key AND c.time_tick = h.time_tick
