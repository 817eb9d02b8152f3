-- Real-time land values at tick 2025-02-01 12:00 with the first rule each matches, in rule order (DuckDB).
WITH dim AS (
  SELECT s.observation_master_id, s.parameter_id, s.observation_sampling_time_s,
         f.statistics_formula_name AS stat, lc.level_parameter_id + 1000 AS level_type, lc.level_from, lc.level_to
  FROM series_context s
  JOIN observed_parameter p ON p.parameter_id = s.parameter_id
  JOIN statistics_formula f ON f.statistics_formula_id = s.statistics_formula_id
  JOIN level_combination lc ON lc.level_combination_id = s.level_combination_id
  JOIN level_parameter lp ON lp.level_parameter_id = lc.level_parameter_id
  WHERE s.platform = 'stationary'
),
obs AS (
  SELECT v.observation_master_id, v.offset_from_time_tick_s, v.observation_value, d.*
  FROM stationary_observation_value v JOIN dim d ON d.observation_master_id = v.observation_master_id
  WHERE v.time_tick = TIMESTAMP '2025-02-01 12:00:00' AND v.real_time_store
),
ordered AS (
  SELECT observation_master_id, offset_from_time_tick_s, observation_value,
    CASE
      WHEN parameter_id = 1 AND level_type = 1006 AND level_from = 2 AND level_to = 2 AND stat = 'Instantaneous' THEN 1
      WHEN parameter_id = 1 THEN 2
      WHEN parameter_id = 4 AND level_type = 1006 AND level_from = 10 AND level_to = 10 AND stat = 'Mean' THEN 3
      WHEN parameter_id = 9 AND level_type = 1006 AND level_from = 0 AND level_to = 0 AND stat = 'Sum'
           AND offset_from_time_tick_s = 0 AND observation_sampling_time_s = 3600 THEN 5
    END AS rule_order
  FROM obs
)
SELECT observation_master_id, offset_from_time_tick_s, observation_value, rule_order,
       CASE rule_order WHEN 1 THEN 'temperature' WHEN 2 THEN 'temperature_any'
                       WHEN 3 THEN 'wind_speed' WHEN 5 THEN 'rain_1h' END AS name
FROM ordered
