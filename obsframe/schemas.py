"""Declared schemas of the store's relations and of the engine's own tables.

Times are zoneless (TIMESTAMP_NTZ, read as UTC) and intervals are whole
seconds. Reading with these schemas, instead of inferring them, keeps a
renamed or retyped column in the store from silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

POINT = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source relations, by table name.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wmo_station_identity": _schema(
        ("wmo_block_number", T.IntegerType()),
        ("wmo_station_number", T.IntegerType()),
        ("wmo_station_name", T.StringType()),
        ("position_id", T.LongType()),
        ("validtime_from", NTZ),
        ("validtime_to", NTZ),
    ),
    "icao_station_identity": _schema(
        ("icao_code", T.StringType()),
        ("icao_station_name", T.StringType()),
        ("position_id", T.LongType()),
        ("validtime_from", NTZ),
        ("validtime_to", NTZ),
    ),
    "ship_sender": _schema(("ship_id", T.StringType()), ("sender_id", T.LongType())),
    "observation_place": _schema(
        ("position_id", T.LongType()),
        ("stationary_position", POINT),
        ("barometer_height", T.DoubleType()),
    ),
    "observed_parameter": _schema(("parameter_id", T.IntegerType()), ("parameter_unit", T.StringType())),
    "statistics_formula": _schema(
        ("statistics_formula_id", T.IntegerType()), ("statistics_formula_name", T.StringType())
    ),
    "level_parameter": _schema(("level_parameter_id", T.IntegerType()), ("unit_name", T.StringType())),
    "level_combination": _schema(
        ("level_combination_id", T.IntegerType()),
        ("level_parameter_id", T.IntegerType()),
        ("level_from", T.DoubleType()),
        ("level_to", T.DoubleType()),
    ),
    "series_context": _schema(
        ("observation_master_id", T.LongType()),
        ("platform", T.StringType()),
        ("position_id", T.LongType()),
        ("sender_id", T.LongType()),
        ("parameter_id", T.IntegerType()),
        ("statistics_formula_id", T.IntegerType()),
        ("level_combination_id", T.IntegerType()),
        ("observation_sampling_time_s", T.IntegerType()),
    ),
    "stationary_observation_value": _schema(
        ("observation_master_id", T.LongType()),
        ("time_tick", NTZ),
        ("offset_from_time_tick_s", T.IntegerType()),
        ("observation_value", T.DoubleType()),
        ("quality", T.StringType()),
        ("station_operating_mode", T.IntegerType()),
        ("value_version_number", T.IntegerType()),
        ("real_time_store", T.BooleanType()),
    ),
    "ship_observation_value": _schema(
        ("observation_master_id", T.LongType()),
        ("time_tick", NTZ),
        ("offset_from_time_tick_s", T.IntegerType()),
        ("observation_value", T.DoubleType()),
        ("quality", T.StringType()),
        ("station_operating_mode", T.IntegerType()),
        ("value_version_number", T.IntegerType()),
        ("lat", T.DoubleType()),
        ("lon", T.DoubleType()),
    ),
    "aerosond_observation_value": _schema(
        ("observation_master_id", T.LongType()),
        ("time_tick", NTZ),
        ("offset_from_time_tick_s", T.IntegerType()),
        ("observation_value", T.DoubleType()),
        ("quality", T.StringType()),
        ("station_operating_mode", T.IntegerType()),
        ("value_version_number", T.IntegerType()),
        ("lat", T.DoubleType()),
        ("lon", T.DoubleType()),
        ("level_parameter_id", T.IntegerType()),
        ("level_from", T.DoubleType()),
        ("level_to", T.DoubleType()),
    ),
}

# What users keep: their station lists and rule files, one row a line, and what they ask for.
USER_SCHEMAS = {
    "station_list_line": _schema(("line_id", T.LongType()), ("list_id", T.LongType()), ("line", T.StringType())),
    "parameter_rule_line": _schema(("line_id", T.LongType()), ("rule_file_id", T.LongType()), ("line", T.StringType())),
    "plot_request": _schema(
        ("request_id", T.LongType()), ("list_id", T.LongType()), ("rule_file_id", T.LongType()), ("obs_time", NTZ)
    ),
}

# The platform a value table's series must have.
VALUE_TABLE_PLATFORM = {
    "stationary_observation_value": "stationary",
    "ship_observation_value": "ship",
    "aerosond_observation_value": "aerosond",
}

# The engine's canonical station row (one per catalog entry).
STATION = _schema(
    ("catalog", T.StringType()),
    ("station_id", T.LongType()),
    ("station_type", T.StringType()),
    ("station_key", T.StringType()),
    ("name", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("height", T.DoubleType()),
    ("max_speed", T.DoubleType()),
    ("wmo_nr", T.IntegerType()),
    ("national_nr", T.IntegerType()),
    ("icao_id", T.StringType()),
    ("call_sign", T.StringType()),
    ("flight_no", T.StringType()),
    ("station_str", T.StringType()),
    ("environment_id", T.IntegerType()),
    ("is_static", T.BooleanType()),
    ("has_data", T.BooleanType()),
    ("from_time", NTZ),
)

# Canonical long observation row shared by all four value sources.
OBSERVATION = _schema(
    ("station_type", T.StringType()),
    ("provider_id", T.LongType()),
    ("observation_master_id", T.LongType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("parameter_id", T.IntegerType()),
    ("level_type", T.IntegerType()),
    ("level_from", T.DoubleType()),
    ("level_to", T.DoubleType()),
    ("level_unit", T.StringType()),
    ("statistics_type", T.StringType()),
    ("value", T.DoubleType()),
    ("unit", T.StringType()),
    ("quality", T.StringType()),
    ("automation_code", T.IntegerType()),
    ("data_version", T.IntegerType()),
    ("valid_from", NTZ),
    ("valid_to", NTZ),
    ("store_time", NTZ),
    ("sampling_s", T.LongType()),
    ("offset_s", T.LongType()),
)

# One upper-air level inside a profile array.
LEVEL = T.StructType(
    [
        T.StructField("rule_order", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("level_from", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("valid_to", NTZ),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
