-- Each land station's sorted provider positions at every whole hour of the archive (DuckDB).
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS t
),
ident AS (
  SELECT CAST(wmo_block_number * 1000 + wmo_station_number AS VARCHAR) AS station_key, position_id, validtime_to
  FROM wmo_station_identity
),
keys AS (SELECT DISTINCT station_key FROM ident),
served AS (
  SELECT DISTINCT i.station_key, h.t, i.position_id FROM ident i JOIN hours h ON i.validtime_to > h.t
)
SELECT k.station_key, h.t AS obs_time,
       coalesce(list_sort(list(s.position_id) FILTER (WHERE s.position_id IS NOT NULL)), []) AS providers
FROM keys k CROSS JOIN hours h
LEFT JOIN served s ON s.station_key = k.station_key AND s.t = h.t
GROUP BY k.station_key, h.t
