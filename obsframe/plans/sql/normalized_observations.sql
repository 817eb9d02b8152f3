-- The three value tables as one canonical observation table; missing lookups give NULLs (DuckDB).
SELECT 'stationary' AS station_type, s.position_id AS provider_id, v.observation_master_id,
       CAST(round(CAST(pl.stationary_position.y AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lat,
       CAST(round(CAST(pl.stationary_position.x AS DECIMAL(18, 6)), 2) AS DOUBLE) AS lon,
       s.parameter_id, lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to, lp.unit_name AS level_unit,
       f.statistics_formula_name AS statistics_type, v.observation_value AS value, p.parameter_unit AS unit, v.quality,
       v.station_operating_mode AS automation_code, v.value_version_number AS data_version,
       v.time_tick - (v.offset_from_time_tick_s + s.observation_sampling_time_s) * INTERVAL 1 SECOND AS valid_from,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND AS valid_to, v.time_tick AS store_time,
       CAST(s.observation_sampling_time_s AS BIGINT) AS sampling_s, CAST(v.offset_from_time_tick_s AS BIGINT) AS offset_s
FROM stationary_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id AND s.platform = 'stationary'
LEFT JOIN observed_parameter p ON p.parameter_id = s.parameter_id
LEFT JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
LEFT JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
LEFT JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
LEFT JOIN observation_place pl ON pl.position_id = s.position_id
UNION ALL
SELECT 'ship', s.sender_id, v.observation_master_id, v.lat, v.lon,
       s.parameter_id, lc.level_parameter_id + 1000, lc.level_from, lc.level_to, lp.unit_name,
       f.statistics_formula_name, v.observation_value, p.parameter_unit, v.quality,
       v.station_operating_mode, v.value_version_number,
       v.time_tick - (v.offset_from_time_tick_s + s.observation_sampling_time_s) * INTERVAL 1 SECOND,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND, v.time_tick,
       CAST(s.observation_sampling_time_s AS BIGINT), CAST(v.offset_from_time_tick_s AS BIGINT)
FROM ship_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id AND s.platform = 'ship'
LEFT JOIN observed_parameter p ON p.parameter_id = s.parameter_id
LEFT JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
LEFT JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
LEFT JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
UNION ALL
SELECT 'aerosond', s.position_id, v.observation_master_id, v.lat, v.lon,
       s.parameter_id, v.level_parameter_id + 1000, v.level_from, v.level_to, lp.unit_name,
       f.statistics_formula_name, v.observation_value, p.parameter_unit, v.quality,
       v.station_operating_mode, v.value_version_number,
       v.time_tick - (v.offset_from_time_tick_s + s.observation_sampling_time_s) * INTERVAL 1 SECOND,
       v.time_tick - v.offset_from_time_tick_s * INTERVAL 1 SECOND, v.time_tick,
       CAST(s.observation_sampling_time_s AS BIGINT), CAST(v.offset_from_time_tick_s AS BIGINT)
FROM aerosond_observation_value v
JOIN series_context s ON s.observation_master_id = v.observation_master_id AND s.platform = 'aerosond'
LEFT JOIN observed_parameter p ON p.parameter_id = s.parameter_id
LEFT JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
LEFT JOIN level_parameter lp ON lp.level_parameter_id = v.level_parameter_id
