-- Rounded coordinates of every position (DuckDB).
SELECT position_id,
       CAST(round(CAST(stationary_position.y AS DECIMAL(18,6)), 2) AS DOUBLE) AS lat,
       CAST(round(CAST(stationary_position.x AS DECIMAL(18,6)), 2) AS DOUBLE) AS lon,
       CAST(round(CAST(stationary_position.z AS DECIMAL(18,6)), 2) AS DOUBLE) AS height,
       barometer_height
FROM observation_place
