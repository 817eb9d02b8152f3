-- Ship snapshot at 2025-02-01 12:00 (DuckDB).
WITH params AS (SELECT TIMESTAMP '2025-02-01 12:00:00' AS t),
keys AS (SELECT DISTINCT trim(ship_id) AS station_key FROM ship_sender),
prov AS (SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender),
dim AS (
  SELECT s.observation_master_id, s.sender_id, s.parameter_id, p.parameter_unit AS unit,
         f.statistics_formula_name AS stat, lc.level_parameter_id + 1000 AS level_type,
         lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'ship'
),
vals AS (
  SELECT v.observation_master_id, v.observation_value, v.value_version_number, v.station_operating_mode,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         CAST(round(CAST(v.lat AS DECIMAL(18,6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(v.lon AS DECIMAL(18,6)), 2) AS DOUBLE) AS lon,
         d.sender_id, d.parameter_id, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM ship_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id, params
  WHERE v.time_tick = params.t
),
fetched AS (SELECT p.station_key, vals.* FROM vals JOIN prov p ON p.sender_id = vals.sender_id),
matched AS (
  SELECT *,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 8 AND level_type = 1104 AND level_from = 0 AND level_to = 0 AND stat = 'Instantaneous' THEN 2
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 3
      WHEN parameter_id = 15 AND level_type = 1160 AND level_from = 0.5 AND level_to = 0.5 AND stat = 'Instantaneous' THEN 4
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
    max(CASE WHEN rule_order = 3 THEN dv END) AS wind_speed,
    max(CASE WHEN rule_order = 4 THEN dv END) AS sea_temperature
  FROM ranked WHERE rn = 1 GROUP BY station_key
),
firsts AS (
  SELECT station_key, lat, lon, valid_to, row_number() OVER (PARTITION BY station_key
           ORDER BY value_version_number ASC NULLS FIRST, valid_to ASC NULLS FIRST,
                    observation_master_id ASC NULLS FIRST, observation_value ASC NULLS FIRST,
                    lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS rn
  FROM fetched
),
head AS (SELECT station_key, min(valid_to) AS report_time, count(*) AS n FROM fetched GROUP BY station_key)
SELECT k.station_key, params.t AS obs_time, coalesce(h.report_time, params.t) AS report_time,
       CASE WHEN h.n > 0 THEN f.lat ELSE 0.0 END AS lat,
       CASE WHEN h.n > 0 THEN f.lon ELSE 0.0 END AS lon,
       coalesce(h.n, 0) > 0 AS has_data,
       c.temperature, c.pressure, c.wind_speed, c.sea_temperature
FROM keys k CROSS JOIN params
LEFT JOIN head h ON h.station_key = k.station_key
LEFT JOIN cells c ON c.station_key = k.station_key
LEFT JOIN firsts f ON f.station_key = k.station_key AND f.rn = 1
