-- Snapshot lines of every land station at every whole hour of the span (DuckDB).
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS t
),
dim AS (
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
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, d.* EXCLUDE (observation_master_id)
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE v.real_time_store AND v.time_tick IN (SELECT t FROM hours)
    AND EXISTS (SELECT 1 FROM wmo_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
ident AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id,
         validtime_from, validtime_to
  FROM wmo_station_identity
),
keys AS (SELECT DISTINCT station_key FROM ident),
key_positions AS (SELECT DISTINCT station_key, position_id FROM ident),
fetched AS (
  SELECT k.station_key, vals.* FROM vals JOIN key_positions k ON k.position_id = vals.position_id
  WHERE EXISTS (SELECT 1 FROM ident i WHERE i.station_key = k.station_key AND i.position_id = k.position_id
                AND i.validtime_to > vals.time_tick)
),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 8 AND level_type = 1104 AND level_from = 0 AND level_to = 0 AND stat = 'Instantaneous' THEN 2
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 3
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
    max(CASE WHEN rule_order = 3 THEN dv END) AS wind_speed
  FROM ranked WHERE rn = 1 GROUP BY station_key, time_tick
),
head AS (SELECT station_key, time_tick, min(valid_to) AS report_time FROM fetched GROUP BY station_key, time_tick),
coords AS (
  SELECT station_key, t, lat, lon FROM (
    SELECT i.station_key, h.t,
           CAST(round(CAST(p.stationary_position.y AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
           CAST(round(CAST(p.stationary_position.x AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
           row_number() OVER (PARTITION BY i.station_key, h.t ORDER BY i.position_id, lat NULLS FIRST, lon NULLS FIRST) AS rn
    FROM ident i JOIN hours h
      ON i.validtime_from <= h.t AND coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59') >= h.t
    LEFT JOIN observation_place p ON p.position_id = i.position_id
  ) WHERE rn = 1
),
snap AS (
  SELECT k.station_key, h.t AS obs_time, coalesce(hd.report_time, h.t) AS report_time, x.lat, x.lon,
         hd.station_key IS NOT NULL AS has_data, c.temperature, c.pressure, c.wind_speed
  FROM keys k CROSS JOIN hours h
  LEFT JOIN head hd ON hd.station_key = k.station_key AND hd.time_tick = h.t
  LEFT JOIN cells c ON c.station_key = k.station_key AND c.time_tick = h.t
  LEFT JOIN coords x ON x.station_key = k.station_key AND x.t = h.t
)
SELECT obs_time, station_key,
       station_key || '|' || strftime(report_time, '%Y-%m-%d') || '|' || strftime(report_time, '%H:%M:%S')
       || '|' || printf('%.6f', coalesce(lat, 0.0)) || '|' || printf('%.6f', coalesce(lon, 0.0))
       || '|' || coalesce(printf('%.1f', temperature), '-32767.0')
       || '|' || coalesce(printf('%.1f', pressure), '-32767.0')
       || '|' || coalesce(printf('%.1f', wind_speed), '-32767.0') AS line
FROM snap
