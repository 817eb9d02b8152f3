-- Every surface value with a series, in display units: kelvin to celsius, pascal to hectopascal (DuckDB).
SELECT v.observation_master_id, v.time_tick, p.parameter_unit AS unit,
       CASE p.parameter_unit WHEN 'kelvin' THEN 'celsius' WHEN 'pascal' THEN 'hectopascal' ELSE p.parameter_unit END AS display_unit,
       CASE p.parameter_unit WHEN 'kelvin' THEN v.observation_value - 273.15
                             WHEN 'pascal' THEN v.observation_value / 100
                             ELSE v.observation_value END AS display_value
FROM stationary_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id
LEFT JOIN observed_parameter p ON p.parameter_id = s.parameter_id
