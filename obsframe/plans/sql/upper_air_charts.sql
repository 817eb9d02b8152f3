-- Soundings on standard pressure levels at 00, 06, 12 and 18 h, interpolated beside measured levels (DuckDB).
WITH times AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 18:00:00', INTERVAL 6 HOUR)) AS t
),
charts AS (SELECT unnest([100000.0, 92500, 85000, 70000, 50000, 40000, 30000, 25000, 20000, 15000, 10000])::DOUBLE AS chart),
dim AS (
  SELECT s.observation_master_id, s.position_id, s.parameter_id AS p
  FROM series_context s
  JOIN observed_parameter o ON o.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  WHERE s.platform = 'aerosond'
),
prov AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS k, position_id, max(validtime_to) AS until
  FROM wmo_station_identity GROUP BY ALL
),
near AS (
  SELECT prov.k, times.t, d.p, v.*,
    rank() OVER (PARTITION BY prov.k, times.t ORDER BY abs(epoch(v.time_tick) - epoch(times.t)), v.time_tick) AS launch
  FROM aerosond_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id
  JOIN times ON v.time_tick BETWEEN times.t - INTERVAL 3 HOUR AND times.t + INTERVAL 3 HOUR
  JOIN prov ON prov.position_id = d.position_id AND prov.until > times.t
  WHERE v.level_parameter_id = 100
),
chosen AS (
  SELECT k, t, level_from AS lev, p, observation_value - CASE WHEN p IN (1, 2) THEN 273.15 ELSE 0 END AS x
  FROM near
  WHERE launch = 1 AND level_from > 0 AND observation_value IS NOT NULL AND p IN (1, 2, 4, 5, 14)
  QUALIFY row_number() OVER (PARTITION BY k, t, p, level_from
    ORDER BY value_version_number DESC, offset_from_time_tick_s, observation_master_id DESC, observation_value DESC) = 1
),
-- Every quantity as one or two numbers: a wind is its east and north parts.
points AS (
  SELECT k, t, lev, CAST(p AS VARCHAR) AS q, x AS a, NULL::DOUBLE AS b, NULL::DOUBLE AS speed, NULL::DOUBLE AS dir FROM chosen WHERE p IN (1, 2, 14)
  UNION ALL
  SELECT s.k, s.t, s.lev, 'wind', s.x * sin(radians(d.x)), s.x * cos(radians(d.x)), s.x, d.x
  FROM chosen s JOIN chosen d ON d.k = s.k AND d.t = s.t AND d.lev = s.lev AND d.p = 5
  WHERE s.p = 4 AND d.x BETWEEN 0 AND 360
),
upper_side AS (
  SELECT k, t, q, chart, points.* EXCLUDE (k, t, q) FROM points JOIN charts ON lev <= chart
  QUALIFY row_number() OVER (PARTITION BY k, t, q, chart ORDER BY lev DESC) = 1
),
lower_side AS (
  SELECT k, t, q, chart, points.* EXCLUDE (k, t, q) FROM points JOIN charts ON lev >= chart
  QUALIFY row_number() OVER (PARTITION BY k, t, q, chart ORDER BY lev) = 1
),
at_level AS (
  SELECT k, t, q, chart, l.lev = chart AS here, l.speed, l.dir,
    CASE WHEN l.lev = chart THEN l.a ELSE l.a + (u.a - l.a) * ln(l.lev / chart) / ln(l.lev / u.lev) END AS a,
    CASE WHEN l.lev = chart THEN l.b ELSE l.b + (u.b - l.b) * ln(l.lev / chart) / ln(l.lev / u.lev) END AS b
  FROM lower_side l JOIN upper_side u USING (k, t, q, chart)
)
SELECT k AS station_key, t AS obs_time, chart AS level,
  max(a) FILTER (q = '1') AS temperature,
  max(a) FILTER (q = '2') AS dew_point,
  max(a) FILTER (q = '14') AS height,
  max(CASE WHEN here THEN speed ELSE sqrt(a * a + b * b) END) FILTER (q = 'wind') AS wind_speed,
  max(CASE WHEN here THEN dir WHEN a = 0 AND b = 0 THEN NULL
           ELSE (CAST(round(degrees(atan2(a, b))) AS BIGINT) + 719) % 360 + 1 END) FILTER (q = 'wind') AS wind_direction
FROM at_level GROUP BY ALL
