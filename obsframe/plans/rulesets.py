"""The standard rule sets the jobs use.

Level types are level_parameter_id + 1000: 1006 height above ground (m),
1100 isobaric (Pa), 1104 height above sea (m), 1160 depth (m).
"""

from __future__ import annotations

from obsframe.operators.rules import Rule, RuleSet

INST, SUM, MEAN = "Instantaneous", "Sum", "Mean"

TEMPERATURE = Rule.at_level(1, "temperature", 1, 1006, 2, INST)
PRESSURE = Rule.at_level(2, "pressure", 8, 1104, 0, INST)
WIND_SPEED = Rule.at_level(3, "wind_speed", 4, 1006, 10, MEAN)


def _renumber(name: str, *rules: Rule) -> RuleSet:
    return RuleSet(name, tuple(Rule(i + 1, *_fields(r)) for i, r in enumerate(rules)))


def _fields(r: Rule):
    return (
        r.name,
        r.parameter_id,
        r.level_type,
        r.level_from,
        r.level_to,
        r.unit,
        r.statistics_type,
        r.data_version,
        r.valid_from_delta_s,
        r.valid_to_delta_s,
    )


DEW_POINT = Rule.at_level(0, "dew_point", 2, 1006, 2, INST)
WIND_SHADOWED = Rule.at_level(0, "wind_shadowed", 4, 1006, 10, MEAN)
SEA_TEMPERATURE = Rule.at_level(0, "sea_temperature", 15, 1160, 0.5, INST)
RAIN_1H = Rule.at_level(0, "rain_1h", 9, 1006, 0, SUM, valid_from_delta_s=-3600, valid_to_delta_s=0)

# Snapshot rules: temperature, pressure and wind speed.
SURFACE = _renumber("surface", TEMPERATURE, PRESSURE, WIND_SPEED)
# Land stations in full; wind_shadowed repeats wind_speed and so never receives a value.
LAND_FULL = _renumber("land_full", TEMPERATURE, DEW_POINT, PRESSURE, WIND_SPEED, WIND_SHADOWED)
AIRPORT = _renumber("airport", TEMPERATURE, DEW_POINT, PRESSURE, WIND_SPEED)
SHIP = _renumber("ship", TEMPERATURE, PRESSURE, WIND_SPEED, SEA_TEMPERATURE)
ARCHIVE = _renumber("archive", TEMPERATURE, PRESSURE, RAIN_1H, WIND_SPEED)
TEMPERATURE_PRESSURE = _renumber("temperature_pressure", TEMPERATURE, PRESSURE)
TEMPERATURE_WIND = _renumber("temperature_wind", TEMPERATURE, WIND_SPEED)
# Daily climate: the extremes of twelve hours, and rain over any period.
CLIMATE = _renumber(
    "climate",
    TEMPERATURE,
    Rule.at_level(0, "highest", 1, 1006, 2, "Max"),
    Rule.at_level(0, "lowest", 1, 1006, 2, "Min"),
    Rule.at_level(0, "wind", 4, 1006, 10, MEAN),
    Rule.at_level(0, "rain", 9, 1006, 0, SUM),
)
# First-match demonstration: a catch-all temperature rule and a shadowed wind rule.
FIRST_MATCH = _renumber(
    "first_match",
    TEMPERATURE,
    Rule(0, "temperature_any", 1),
    WIND_SPEED,
    WIND_SHADOWED,
    RAIN_1H,
)

# Upper-air profiles: every matching rule yields a level.
PROFILE = RuleSet(
    "upper",
    (
        Rule(1, "temperature", 1, 1100),
        Rule(2, "wind_speed", 4, 1100),
        Rule(3, "temperature_500", 1, 1100, 50000.0, 50000.0),
    ),
)
PROFILE_WITH_HEIGHT_WINDS = RuleSet("upper_height", PROFILE.rules + (Rule(4, "wind_by_height", 4, 1104),))
# Winds come by pressure and by height above sea; neither is ever turned into the other.
PROFILE_BOTH_WINDS = RuleSet(
    "upper_both",
    (
        Rule(1, "temperature", 1, 1100),
        Rule(2, "wind_speed", 4, 1100),
        Rule(3, "wind_direction", 5, 1100),
        Rule(4, "wind_speed_by_height", 4, 1104),
        Rule(5, "wind_direction_by_height", 5, 1104),
    ),
)
