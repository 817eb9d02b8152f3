-- Sorted provider ids of every land station, airport and ship at 2025-02-01 12:00 (DuckDB).
WITH cat AS (
  SELECT DISTINCT 'WMO' AS station_type, CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key FROM wmo_station_identity
  UNION ALL SELECT DISTINCT 'ICAO', icao_code FROM icao_station_identity
  UNION ALL SELECT DISTINCT 'SHIP', trim(ship_id) FROM ship_sender
),
prov AS (
  SELECT 'WMO' AS station_type, CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id AS provider_id
  FROM wmo_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00'
  UNION ALL SELECT 'ICAO', icao_code, position_id FROM icao_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00'
  UNION ALL SELECT 'SHIP', trim(ship_id), sender_id FROM ship_sender
)
SELECT c.station_type, c.station_key,
       coalesce(list_sort(list_distinct(list(p.provider_id) FILTER (WHERE p.provider_id IS NOT NULL))), []) AS providers
FROM cat c LEFT JOIN prov p ON p.station_type = c.station_type AND p.station_key = c.station_key
GROUP BY c.station_type, c.station_key
