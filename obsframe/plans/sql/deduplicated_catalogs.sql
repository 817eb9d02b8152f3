-- Catalogs of 2025-01-01 00:00, 2025-02-01 00:00 and 2025-03-31 23:00 merged; stations equal on their
-- identifying fields collapse to the member with the smallest (catalog, station_id); each catalog numbers
-- land stations, airports and ships 1..N as one list (DuckDB).
WITH nows AS (
  SELECT * FROM (VALUES ('day_first', TIMESTAMP '2025-01-01 00:00:00'), ('day_month', TIMESTAMP '2025-02-01 00:00:00'),
                        ('day_last', TIMESTAMP '2025-03-31 23:00:00')) AS n(catalog, now)
),
place AS (
  SELECT position_id,
         CAST(round(CAST(stationary_position.y AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
         CAST(round(CAST(stationary_position.x AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
         CAST(round(CAST(stationary_position.z AS DECIMAL(18, 6)), 2) AS DOUBLE) AS height
  FROM observation_place
),
land_valid AS (
  SELECT n.catalog, CAST(i.wmo_block_number * 1000 + i.wmo_station_number AS VARCHAR) AS station_key,
         i.position_id, i.wmo_station_name AS name, p.lat, p.lon, p.height
  FROM wmo_station_identity i CROSS JOIN nows n LEFT JOIN place p ON p.position_id = i.position_id
  WHERE i.validtime_from <= n.now AND coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59') >= n.now
),
air_valid AS (
  SELECT n.catalog, i.icao_code AS station_key, i.position_id, i.icao_station_name AS name, p.lat, p.lon, p.height
  FROM icao_station_identity i CROSS JOIN nows n LEFT JOIN place p ON p.position_id = i.position_id
  WHERE i.validtime_from <= n.now AND coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59') >= n.now
),
land AS (
  SELECT 'WMO' AS station_type, catalog, station_key, name, lat, lon, height FROM (
    SELECT *, row_number() OVER (PARTITION BY catalog, station_key
      ORDER BY position_id, name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, height NULLS FIRST) AS rn
    FROM land_valid) WHERE rn = 1
),
air AS (
  SELECT 'ICAO' AS station_type, c.catalog, c.station_key, a.name, a.lat, a.lon, a.height
  FROM (SELECT DISTINCT n.catalog, icao_code AS station_key FROM icao_station_identity CROSS JOIN nows n) c
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY catalog, station_key
               ORDER BY position_id, name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, height NULLS FIRST) AS rn
             FROM air_valid) a ON a.catalog = c.catalog AND a.station_key = c.station_key AND a.rn = 1
),
ships AS (
  SELECT DISTINCT 'SHIP' AS station_type, n.catalog, trim(ship_id) AS station_key, CAST(NULL AS VARCHAR) AS name,
         0.0::DOUBLE AS lat, 0.0::DOUBLE AS lon, 0.0::DOUBLE AS height
  FROM ship_sender CROSS JOIN nows n
),
stations AS (SELECT * FROM land UNION ALL SELECT * FROM air UNION ALL SELECT * FROM ships),
catalogs AS (
  SELECT catalog, station_type,
         row_number() OVER (PARTITION BY catalog, station_type
           ORDER BY CASE WHEN station_type = 'WMO' THEN TRY_CAST(station_key AS BIGINT) END NULLS LAST, station_key) AS station_id,
         station_key, name, lat, lon, height
  FROM stations
),
mixed AS (
  SELECT catalog, station_type, station_key,
         row_number() OVER (PARTITION BY catalog
           ORDER BY CASE station_type WHEN 'WMO' THEN 1 WHEN 'ICAO' THEN 2 ELSE 3 END, station_id) AS station_id
  FROM catalogs
),
ided AS (
  SELECT catalog, station_id, station_type, station_key,
         CASE WHEN station_type = 'WMO' THEN TRY_CAST(station_key AS INTEGER) END AS wmo_nr,
         CASE WHEN station_type = 'ICAO' THEN nullif(station_key, '') END AS icao_id,
         CASE WHEN station_type = 'SHIP' THEN nullif(station_key, '') END AS call_sign
  FROM mixed
),
classes AS (
  SELECT *,
         row_number() OVER (PARTITION BY station_type, wmo_nr, icao_id, call_sign ORDER BY catalog, station_id) AS rn,
         count(*) OVER (PARTITION BY station_type, wmo_nr, icao_id, call_sign) AS n_copies
  FROM ided
)
SELECT catalog, station_id, station_type, station_key, n_copies FROM classes WHERE rn = 1
