-- Temperatures, rain and strongest wind per land station and day ending at 18 h (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.position_id, p.parameter_unit AS unit,
    CASE
      WHEN s.parameter_id = 1 AND lc.level_from = 2 AND lc.level_to = 2 AND f.statistics_formula_name = 'Instantaneous' THEN 't'
      WHEN s.parameter_id = 1 AND lc.level_from = 2 AND lc.level_to = 2 AND f.statistics_formula_name = 'Max' THEN 'tx'
      WHEN s.parameter_id = 1 AND lc.level_from = 2 AND lc.level_to = 2 AND f.statistics_formula_name = 'Min' THEN 'tn'
      WHEN s.parameter_id = 4 AND lc.level_from = 10 AND lc.level_to = 10 AND f.statistics_formula_name = 'Mean' THEN 'w'
      WHEN s.parameter_id = 9 AND lc.level_from = 0 AND lc.level_to = 0 AND f.statistics_formula_name = 'Sum'
        AND s.observation_sampling_time_s IN (3600, 43200) THEN 'r' || (s.observation_sampling_time_s // 3600)
    END AS cell
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary' AND lc.level_parameter_id = 6
),
prov AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id, max(validtime_to) AS until
  FROM wmo_station_identity GROUP BY ALL
),
ranked AS (
  SELECT p.station_key, v.time_tick AS t, d.cell,
    CASE WHEN d.unit = 'kelvin' THEN v.observation_value - 273.15 ELSE v.observation_value END AS x,
    row_number() OVER (PARTITION BY p.station_key, v.time_tick, d.cell
      ORDER BY v.value_version_number DESC, v.offset_from_time_tick_s, v.observation_master_id DESC, v.observation_value DESC) AS rn
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id
  JOIN prov p ON p.position_id = d.position_id AND p.until > v.time_tick
  WHERE v.real_time_store AND v.observation_value IS NOT NULL AND d.cell IS NOT NULL
    AND v.time_tick BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-03-31 23:00:00'
    AND v.time_tick = date_trunc('hour', v.time_tick)
    AND EXISTS (SELECT 1 FROM wmo_station_identity i
                WHERE i.position_id = d.position_id AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
kept AS (
  SELECT station_key, t, cell, x, CAST(t + INTERVAL 5 HOUR AS DATE) AS day, hour(t) BETWEEN 7 AND 18 AS second_half
  FROM ranked
  WHERE rn = 1
    AND CASE WHEN cell IN ('t', 'tx', 'tn') THEN x BETWEEN -90 AND 60 WHEN cell = 'w' THEN x BETWEEN 0 AND 120 ELSE x BETWEEN 0 AND 400 END
    AND (cell IN ('t', 'w', 'r1') OR hour(t) IN (6, 18))
),
halves AS (
  SELECT station_key, day, second_half,
    coalesce(max(x) FILTER (cell = 'r12'), sum(x) FILTER (cell = 'r1')) AS rain,
    CASE WHEN count(*) FILTER (cell = 'r12') > 0 THEN 12 ELSE count(*) FILTER (cell = 'r1') END AS hours
  FROM kept GROUP BY ALL
),
rain AS (SELECT station_key, day, sum(rain) AS rain, CAST(sum(hours) AS BIGINT) AS rain_hours FROM halves GROUP BY ALL)
SELECT k.station_key, k.day,
  round(avg(x) FILTER (cell = 't'), 6) AS temp_mean,
  min(x) FILTER (cell IN ('t', 'tx', 'tn')) AS temp_min,
  max(x) FILTER (cell IN ('t', 'tx', 'tn')) AS temp_max,
  count(*) FILTER (cell = 't') AS n_temperature,
  any_value(r.rain) AS rain, any_value(r.rain_hours) AS rain_hours,
  max(x) FILTER (cell = 'w') AS wind_max
FROM kept k JOIN rain r ON r.station_key = k.station_key AND r.day = k.day
GROUP BY k.station_key, k.day
