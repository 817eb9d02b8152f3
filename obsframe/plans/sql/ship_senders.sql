-- Every sender id of each trimmed call sign (DuckDB).
SELECT DISTINCT trim(ship_id) AS station_key, sender_id FROM ship_sender
