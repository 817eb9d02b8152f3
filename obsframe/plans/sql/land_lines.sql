-- Land snapshot lines at 2025-02-01 12:00: key|date|clock|lat|lon|temperature|pressure|wind_speed,
-- cells as C's %.1f, missing as -32767.0, coordinates of the smallest valid position (DuckDB).
WITH params AS (SELECT TIMESTAMP '2025-02-01 12:00:00' AS t),
keys AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key
  FROM wmo_station_identity
),
prov AS (
  SELECT DISTINCT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id
  FROM wmo_station_identity, params WHERE validtime_to > t
),
dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id, p.parameter_unit AS unit,
         f.statistics_formula_name AS stat, lc.level_parameter_id + 1000 AS level_type,
         lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary'
),
vals AS (
  SELECT v.observation_master_id, v.time_tick, v.observation_value, v.value_version_number,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         d.position_id, d.parameter_id, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id, params
  WHERE v.time_tick = params.t AND v.real_time_store
    AND EXISTS (SELECT 1 FROM wmo_station_identity i
                WHERE i.position_id = d.position_id
                  AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
fetched AS (
  SELECT p.station_key, vals.* FROM vals JOIN prov p ON p.position_id = vals.position_id
),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 8 AND level_type = 1104 AND level_from = 0 AND level_to = 0 AND stat = 'Instantaneous' THEN 2
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 3
    END AS rule_order,
    CASE WHEN unit = 'kelvin' THEN observation_value / 1 + -273.15
         WHEN unit = 'pascal' THEN observation_value / 100 + 0
         ELSE observation_value END AS dv
  FROM fetched
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_key, rule_order
           ORDER BY value_version_number DESC, valid_to DESC, observation_master_id DESC, dv DESC) AS rn
  FROM matched WHERE rule_order IS NOT NULL AND dv IS NOT NULL
),
cells AS (
  SELECT station_key,
    max(CASE WHEN rule_order = 1 THEN dv END) AS temperature,
    max(CASE WHEN rule_order = 2 THEN dv END) AS pressure,
    max(CASE WHEN rule_order = 3 THEN dv END) AS wind_speed
  FROM ranked WHERE rn = 1 GROUP BY station_key
),
head AS (
  SELECT station_key, min(valid_to) AS report_time, count(*) AS n FROM fetched GROUP BY station_key
),
coords AS (
  SELECT station_key, lat, lon FROM (
    SELECT CAST(i.wmo_block_number * 1000 + i.wmo_station_number AS VARCHAR) AS station_key,
           CAST(round(CAST(p.stationary_position.y AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
           CAST(round(CAST(p.stationary_position.x AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
           row_number() OVER (PARTITION BY i.wmo_block_number * 1000 + i.wmo_station_number
             ORDER BY i.position_id, lat NULLS FIRST, lon NULLS FIRST) AS rn
    FROM wmo_station_identity i CROSS JOIN params
    LEFT JOIN observation_place p ON p.position_id = i.position_id
    WHERE i.validtime_from <= params.t AND coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59') >= params.t
  ) WHERE rn = 1
),
snap AS (
  SELECT k.station_key, coalesce(h.report_time, params.t) AS report_time, x.lat, x.lon,
         c.temperature, c.pressure, c.wind_speed
  FROM keys k CROSS JOIN params
  LEFT JOIN head h ON h.station_key = k.station_key
  LEFT JOIN cells c ON c.station_key = k.station_key
  LEFT JOIN coords x ON x.station_key = k.station_key
)
SELECT station_key,
       station_key || '|' || strftime(report_time, '%Y-%m-%d') || '|' || strftime(report_time, '%H:%M:%S')
       || '|' || printf('%.6f', coalesce(lat, 0.0)) || '|' || printf('%.6f', coalesce(lon, 0.0))
       || '|' || coalesce(printf('%.1f', temperature), '-32767.0')
       || '|' || coalesce(printf('%.1f', pressure), '-32767.0')
       || '|' || coalesce(printf('%.1f', wind_speed), '-32767.0') AS line
FROM snap
