-- The land catalog numbered 0..N-1 by key as a number; no list selects every station (DuckDB).
SELECT row_number() OVER (ORDER BY wmo_nr) - 1 AS station_index, CAST(wmo_nr AS VARCHAR) AS station_key
FROM (SELECT DISTINCT wmo_block_number * 1000 + wmo_station_number AS wmo_nr FROM wmo_station_identity)
