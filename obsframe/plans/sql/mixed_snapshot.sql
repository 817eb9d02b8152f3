-- Mixed catalog (land, airport, ship) for every hour of 2025-01-01 .. 2025-03-31 (DuckDB).
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS t
),
dim AS (
  SELECT s.observation_master_id, s.platform, s.position_id, s.sender_id, s.parameter_id,
         p.parameter_unit AS unit, f.statistics_formula_name AS stat,
         lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
),
land_id AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id,
         validtime_from, validtime_to FROM wmo_station_identity
),
air_id AS (
  SELECT icao_code AS station_key, position_id, validtime_from, validtime_to FROM icao_station_identity
),
land_vals AS (
  SELECT 'WMO' AS station_type, b.station_key, v.time_tick AS obs_time, v.observation_master_id,
         v.observation_value, v.value_version_number, v.station_operating_mode,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon,
         d.parameter_id, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id AND d.platform = 'stationary'
  JOIN (SELECT DISTINCT station_key, position_id, validtime_to FROM land_id) b
    ON b.position_id = d.position_id AND b.validtime_to > v.time_tick
  WHERE v.real_time_store AND v.time_tick IN (SELECT t FROM hours)
    AND EXISTS (SELECT 1 FROM wmo_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
air_vals AS (
  SELECT 'ICAO' AS station_type, b.station_key,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS obs_time, v.observation_master_id,
         v.observation_value, v.value_version_number, v.station_operating_mode,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon,
         d.parameter_id, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM stationary_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id AND d.platform = 'stationary'
  JOIN (SELECT DISTINCT station_key, position_id, validtime_to FROM air_id) b
    ON b.position_id = d.position_id
   AND b.validtime_to > v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND
  WHERE v.real_time_store
    AND v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND IN (SELECT t FROM hours)
    AND v.time_tick = date_trunc('hour', v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND) + INTERVAL 1 HOUR
    AND EXISTS (SELECT 1 FROM icao_station_identity i WHERE i.position_id = d.position_id
                AND i.validtime_from <= v.time_tick AND v.time_tick <= i.validtime_to)
),
ship_vals AS (
  SELECT 'SHIP' AS station_type, b.station_key, v.time_tick AS obs_time, v.observation_master_id,
         v.observation_value, v.value_version_number, v.station_operating_mode,
         v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to,
         CAST(round(CAST(v.lat AS DECIMAL(18,6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(v.lon AS DECIMAL(18,6)), 2) AS DOUBLE) AS lon,
         d.parameter_id, d.unit, d.stat, d.level_type, d.level_from, d.level_to
  FROM ship_observation_value v
  JOIN dim d ON d.observation_master_id = v.observation_master_id AND d.platform = 'ship'
  JOIN (SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender) b ON b.sender_id = d.sender_id
  WHERE v.time_tick IN (SELECT t FROM hours)
),
allv AS (SELECT * FROM land_vals UNION ALL SELECT * FROM air_vals UNION ALL SELECT * FROM ship_vals),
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
  FROM allv
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_type, station_key, obs_time, rule_order
           ORDER BY value_version_number DESC, valid_to DESC, observation_master_id DESC, dv DESC) AS rn
  FROM matched WHERE rule_order IS NOT NULL AND dv IS NOT NULL
),
cells AS (
  SELECT station_type, station_key, obs_time,
    max(CASE WHEN rule_order = 1 THEN dv END) AS temperature,
    max(CASE WHEN rule_order = 2 THEN dv END) AS pressure,
    max(CASE WHEN rule_order = 3 THEN dv END) AS wind_speed
  FROM ranked WHERE rn = 1 GROUP BY ALL
),
firsts AS (
  SELECT station_type, station_key, obs_time, lat, lon, row_number() OVER (
           PARTITION BY station_type, station_key, obs_time
           ORDER BY value_version_number ASC NULLS FIRST, valid_to ASC NULLS FIRST,
                    observation_master_id ASC NULLS FIRST, observation_value ASC NULLS FIRST,
                    lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS rn
  FROM allv
),
head AS (
  SELECT station_type, station_key, obs_time, min(valid_to) AS report_time, count(*) AS n FROM allv GROUP BY ALL
),
places AS (
  SELECT position_id,
         CAST(round(CAST(stationary_position.y AS DECIMAL(18,6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(stationary_position.x AS DECIMAL(18,6)), 2) AS DOUBLE) AS lon
  FROM observation_place
),
cat_pos AS (
  SELECT station_type, station_key, t, min(position_id) AS position_id FROM (
    SELECT 'WMO' AS station_type, station_key, position_id, validtime_from, validtime_to FROM land_id
    UNION ALL SELECT 'ICAO', station_key, position_id, validtime_from, validtime_to FROM air_id
  ) i JOIN hours h ON i.validtime_from <= h.t AND h.t <= coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59')
  GROUP BY ALL
),
grid AS (
  SELECT k.station_type, k.station_key, h.t AS obs_time FROM (
    SELECT DISTINCT 'WMO' AS station_type, station_key FROM land_id
    UNION ALL SELECT DISTINCT 'ICAO', station_key FROM air_id
    UNION ALL SELECT DISTINCT 'SHIP', trim(ship_id) FROM ship_sender
  ) k CROSS JOIN hours h
)
SELECT g.station_type, g.station_key, g.obs_time,
       CASE WHEN g.station_type = 'ICAO' THEN g.obs_time ELSE coalesce(hd.report_time, g.obs_time) END AS report_time,
       CASE WHEN g.station_type = 'SHIP' THEN (CASE WHEN hd.n > 0 THEN f.lat ELSE 0.0 END) ELSE pl.lat END AS lat,
       CASE WHEN g.station_type = 'SHIP' THEN (CASE WHEN hd.n > 0 THEN f.lon ELSE 0.0 END) ELSE pl.lon END AS lon,
       coalesce(hd.n, 0) > 0 AS has_data, c.temperature, c.pressure, c.wind_speed
FROM grid g
LEFT JOIN head hd USING (station_type, station_key, obs_time)
LEFT JOIN cells c USING (station_type, station_key, obs_time)
LEFT JOIN firsts f ON f.station_type = g.station_type AND f.station_key = g.station_key AND f.obs_time = g.obs_time AND f.rn = 1
LEFT JOIN cat_pos cp ON cp.station_type = g.station_type AND cp.station_key = g.station_key AND cp.t = g.obs_time
LEFT JOIN places pl ON pl.position_id = cp.position_id
