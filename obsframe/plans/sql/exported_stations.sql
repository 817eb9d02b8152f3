-- Every land key, airport code and call sign as one 17-field SQL value tuple, with the name and
-- coordinates of the smallest position valid at 2025-02-01 00:00 (DuckDB).
WITH place AS (
  SELECT position_id,
         stationary_position.y AS lat,
         stationary_position.x AS lon,
         stationary_position.z AS height
  FROM observation_place
),
ident AS (
  SELECT 'WMO' AS station_type, CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key,
         position_id, wmo_station_name AS name, validtime_from, validtime_to
  FROM wmo_station_identity
  UNION ALL
  SELECT 'ICAO', icao_code, position_id, icao_station_name, validtime_from, validtime_to FROM icao_station_identity
),
firsts AS (
  SELECT * FROM (
    SELECT i.station_type, i.station_key, i.name, p.lat, p.lon, p.height,
           row_number() OVER (PARTITION BY i.station_type, i.station_key
             ORDER BY i.position_id, i.name NULLS FIRST, p.lat NULLS FIRST, p.lon NULLS FIRST, p.height NULLS FIRST) AS rn
    FROM ident i LEFT JOIN place p ON p.position_id = i.position_id
    WHERE i.validtime_from <= TIMESTAMP '2025-02-01 00:00:00'
      AND coalesce(i.validtime_to, TIMESTAMP '9999-12-31 23:59:59') >= TIMESTAMP '2025-02-01 00:00:00'
  ) WHERE rn = 1
),
stations AS (
  SELECT k.station_type, k.station_key, f.name, f.lat, f.lon, f.height
  FROM (SELECT DISTINCT station_type, station_key FROM ident) k
  LEFT JOIN firsts f ON f.station_type = k.station_type AND f.station_key = k.station_key
  UNION ALL
  SELECT DISTINCT 'SHIP', trim(ship_id), NULL, NULL, NULL, NULL FROM ship_sender
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_type
           ORDER BY CASE WHEN station_type = 'WMO' THEN TRY_CAST(station_key AS BIGINT) END NULLS LAST, station_key) AS station_id
  FROM stations
)
SELECT station_type, station_key,
       '(' || station_id || ',''' || station_type || ''','
       || coalesce(printf('%g', lat), 'NULL') || ',' || coalesce(printf('%g', lon), 'NULL') || ','
       || coalesce(printf('%g', height), 'NULL') || ',NULL,'
       || coalesce('''' || replace(nullif(name, ''), '''', '''''') || '''', 'NULL') || ','
       || coalesce(CAST(CASE WHEN station_type = 'WMO' THEN TRY_CAST(station_key AS INTEGER) END AS VARCHAR), 'NULL') || ',NULL,'
       || CASE WHEN station_type = 'ICAO' AND station_key <> '' THEN '''' || replace(station_key, '''', '''''') || '''' ELSE 'NULL' END || ','
       || CASE WHEN station_type = 'SHIP' AND station_key <> '' THEN '''' || replace(station_key, '''', '''''') || '''' ELSE 'NULL' END || ','
       || 'NULL,NULL,''0'',''0'',''0'',''1970-01-01 00:00:00'')' AS tuple
FROM numbered
