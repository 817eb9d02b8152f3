-- Airport snapshots with data for every :20 and :50 report time of the archive, each read from the
-- next whole hour's tick (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id,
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
  SELECT v.observation_master_id, v.time_tick, v.observation_value, v.value_version_number,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS t, d.*
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE v.real_time_store
    AND EXISTS (SELECT 1 FROM icao_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
reports AS (
  SELECT * FROM vals
  WHERE minute(t) IN (20, 50) AND second(t) = 0
    AND t BETWEEN TIMESTAMP '2025-01-01 00:20:00' AND TIMESTAMP '2025-03-31 23:50:00'
    AND time_tick = date_trunc('hour', t) + INTERVAL 1 HOUR
),
key_positions AS (SELECT DISTINCT icao_code AS station_key, position_id FROM icao_station_identity),
fetched AS (
  SELECT k.station_key, r.* EXCLUDE (position_id) FROM reports r JOIN key_positions k ON k.position_id = r.position_id
  WHERE EXISTS (SELECT 1 FROM icao_station_identity i
                WHERE i.icao_code = k.station_key AND i.position_id = k.position_id AND i.validtime_to > r.t)
),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 2 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 2
      WHEN parameter_id = 8 AND level_type = 1104 AND level_from = 0 AND level_to = 0 AND stat = 'Instantaneous' THEN 3
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 4
    END AS rule_order,
    CASE WHEN unit = 'kelvin' THEN observation_value - 273.15
         WHEN unit = 'pascal' THEN observation_value / 100
         ELSE observation_value END AS dv
  FROM fetched
),
ranked AS (
  SELECT station_key, t, rule_order, dv,
         row_number() OVER (PARTITION BY station_key, t, rule_order
           ORDER BY value_version_number DESC, observation_master_id DESC, dv DESC) AS rn
  FROM matched WHERE rule_order IS NOT NULL AND dv IS NOT NULL
),
cells AS (
  SELECT station_key, t,
    max(CASE WHEN rule_order = 1 THEN dv END) AS temperature,
    max(CASE WHEN rule_order = 2 THEN dv END) AS dew_point,
    max(CASE WHEN rule_order = 3 THEN dv END) AS pressure,
    max(CASE WHEN rule_order = 4 THEN dv END) AS wind_speed
  FROM ranked WHERE rn = 1 GROUP BY station_key, t
)
SELECT h.station_key, h.t AS obs_time, c.temperature, c.dew_point, c.pressure, c.wind_speed
FROM (SELECT DISTINCT station_key, t FROM fetched) h
LEFT JOIN cells c ON c.station_key = h.station_key AND c.t = h.t
