-- Positions of each land station valid after 2025-02-01 12:00 that have a place row (DuckDB).
WITH valid AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id,
         wmo_station_name AS name, validtime_from, validtime_to,
         row_number() OVER (PARTITION BY wmo_block_number * 1000 + wmo_station_number, position_id
                            ORDER BY validtime_from, validtime_to NULLS FIRST, wmo_station_name NULLS FIRST) AS rn
  FROM wmo_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00'
)
SELECT v.station_key, v.position_id, v.name,
       CAST(round(CAST(p.stationary_position.y AS DECIMAL(18,6)), 2) AS DOUBLE) AS lat,
       CAST(round(CAST(p.stationary_position.x AS DECIMAL(18,6)), 2) AS DOUBLE) AS lon,
       CAST(round(CAST(p.stationary_position.z AS DECIMAL(18,6)), 2) AS DOUBLE) AS height,
       p.barometer_height, v.validtime_from, v.validtime_to
FROM valid v JOIN observation_place p ON p.position_id = v.position_id
WHERE v.rn = 1
