-- Positions of each airport code (as stored) valid after 2025-02-01 12:00, with place coordinates (DuckDB).
WITH valid AS (
  SELECT icao_code AS station_key, position_id, icao_station_name AS name, validtime_from, validtime_to,
         row_number() OVER (PARTITION BY icao_code, position_id ORDER BY validtime_from, validtime_to, icao_station_name NULLS FIRST) AS rn
  FROM icao_station_identity WHERE validtime_to > TIMESTAMP '2025-02-01 12:00:00'
)
SELECT v.station_key, v.position_id, v.name,
       CAST(round(CAST(p.stationary_position.y AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
       CAST(round(CAST(p.stationary_position.x AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
       CAST(round(CAST(p.stationary_position.z AS DECIMAL(18, 6)), 2) AS DOUBLE) AS height
FROM valid v JOIN observation_place p ON p.position_id = v.position_id
WHERE v.rn = 1
