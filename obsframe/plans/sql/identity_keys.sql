-- Distinct identities with their source key, WMO number and output station key (DuckDB).
SELECT DISTINCT 'WMO' AS station_type,
       CAST(wmo_block_number AS VARCHAR) || ';' || CAST(wmo_station_number AS VARCHAR) AS source_key,
       wmo_block_number * 1000 + wmo_station_number AS wmo_nr,
       CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key
FROM wmo_station_identity
UNION
SELECT DISTINCT 'ICAO', icao_code, CAST(NULL AS INTEGER), icao_code FROM icao_station_identity
UNION
SELECT DISTINCT 'SHIP', ship_id, CAST(NULL AS INTEGER), trim(ship_id) FROM ship_sender
