-- Every upper-air value with a series paired with each profile rule it matches, height winds included (DuckDB).
WITH obs AS (
  SELECT v.observation_master_id, v.time_tick, v.level_from, v.level_to, v.observation_value,
         s.parameter_id, v.level_parameter_id + 1000 AS level_type
  FROM aerosond_observation_value v
  JOIN series_context s ON s.observation_master_id = v.observation_master_id AND s.platform = 'aerosond'
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_parameter lp ON lp.level_parameter_id = v.level_parameter_id
),
rules AS (
  SELECT * FROM (VALUES (1, 'temperature', 1, 1100, NULL, NULL), (2, 'wind_speed', 4, 1100, NULL, NULL),
                        (3, 'temperature_500', 1, 1100, 50000.0, 50000.0), (4, 'wind_by_height', 4, 1104, NULL, NULL))
         AS r(rule_order, name, parameter_id, level_type, level_from, level_to)
)
SELECT o.observation_master_id, o.time_tick, o.level_from, o.observation_value, r.rule_order, r.name
FROM obs o JOIN rules r ON r.parameter_id = o.parameter_id AND r.level_type = o.level_type
 AND (r.level_from IS NULL OR r.level_from = o.level_from) AND (r.level_to IS NULL OR r.level_to = o.level_to)
