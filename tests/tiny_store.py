"""A hand-built miniature observation store for worked examples.

Every row here is made up for the tests. The store holds:

* land station 1001 (block 1, number 1), relocated at 2025-02-01 12:00 from
  position 10 to position 11 (the two validities meet at that instant);
* land station 2002 at position 20, which never reports;
* airport ENGM at position 30, and airport "engm " (lower case, trailing
  space), a separate code at the same position;
* ship "LMXQ      " (space padded) with sender 40, and a second sender 41
  that never reports.

Values are chosen so that one hour exercises corrections, a NULL correction,
a row outside the real-time feed, a row of the old position, a row whose
statistic matches no rule, and the METAR rule that a report for T is filed
under the next whole hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from obsframe.schemas import SOURCE_SCHEMAS
from obsframe.sources.store import Sources

T12 = dt.datetime(2025, 2, 1, 12, 0, 0)
OPEN = dt.datetime(2999, 12, 31, 23, 59, 59)
START = dt.datetime(2025, 1, 1)


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 2, day, hour, minute, 0)


ROWS = {
    "wmo_station_identity": [
        (1, 1, "Old Field", 10, START, T12),
        (1, 1, "New Field", 11, T12, OPEN),
        (2, 2, "Quiet Hill", 20, START, OPEN),
    ],
    "icao_station_identity": [
        ("ENGM", "Airport", 30, START, OPEN),
        ("engm ", None, 30, START, OPEN),
    ],
    "ship_sender": [("LMXQ      ", 40), ("LMXQ      ", 41)],
    "observation_place": [
        (10, (10.0, 60.005, 5.0), 6.0),
        (11, (10.5, 60.5, 6.0), 7.0),
        (20, (11.0, 61.0, None), None),
        (30, (11.1, 60.2, 200.0), 201.0),
    ],
    "observed_parameter": [(1, "kelvin"), (2, "kelvin"), (4, "metre_per_second"), (8, "pascal"), (15, "kelvin")],
    "statistics_formula": [(1, "Instantaneous"), (2, "Mean"), (3, "Sum")],
    "level_parameter": [(6, "m"), (100, "Pa"), (104, "m"), (160, "m")],
    "level_combination": [(1, 6, 2.0, 2.0), (2, 104, 0.0, 0.0), (3, 6, 10.0, 10.0), (4, 160, 0.5, 0.5)],
    "series_context": [
        (100, "stationary", 11, None, 1, 1, 1, 0),
        (101, "stationary", 11, None, 8, 1, 2, 0),
        (102, "stationary", 11, None, 4, 2, 3, 600),
        (103, "stationary", 10, None, 1, 1, 1, 0),
        (104, "stationary", 11, None, 1, 3, 1, 3600),
        (300, "stationary", 30, None, 1, 1, 1, 0),
        (400, "ship", None, 40, 1, 1, 1, 0),
        (401, "ship", None, 40, 15, 1, 4, 0),
        (500, "aerosond", 11, None, 1, 1, None, 0),
    ],
    "stationary_observation_value": [
        # temperature: original, correction (wins), NULL correction (never wins)
        (100, at(12), 0, 283.15, "q", 1, 0, True),
        (100, at(12), 0, 284.15, "q", 1, 1, True),
        (100, at(12), 0, None, "q", 1, 2, True),
        # pressure loaded from the archive feed only: not fetched
        (101, at(12), 0, 101325.0, "q", 1, 0, False),
        # wind speed, a ten-minute mean ending 11:50
        (102, at(12), 600, 5.0, "q", 0, 0, True),
        # old position: valid at the tick, but no longer a provider at 12:00
        (103, at(12), 0, 273.15, "q", 1, 0, True),
        # a sum matches no instantaneous rule, yet counts as fetched
        (104, at(12), 0, 1.0, "q", 1, 0, True),
        # the next hour
        (100, at(13), 0, 280.15, "q", 1, 0, True),
        # airport: report for 12:00 filed under 13:00; report for 11:50 under 12:00
        (300, at(13), 3600, 273.15, "m", 2, 0, True),
        (300, at(12), 600, 274.15, "m", 2, 0, True),
        # filed under 12:00 but valid at 11:00: answers no report time
        (300, at(12), 3600, 275.15, "m", 2, 0, True),
    ],
    "ship_observation_value": [
        (400, at(12), 0, 290.15, "s", 0, 0, 59.123, 5.456),
        (401, at(12), 0, 280.15, "s", 0, 0, 59.2, 5.5),
        (400, at(13), 1800, 289.15, "s", 0, 0, 59.3, 5.6),
    ],
    "aerosond_observation_value": [
        # a launch filed under 11:00; later levels are valid after the tick
        (500, at(11), 0, 270.15, "a", 0, 0, 60.5, 10.5, 100, 100000.0, 100000.0),
        (500, at(11), -600, 250.15, "a", 0, 0, 60.6, 10.6, 100, 50000.0, 50000.0),
        (500, at(11), -600, 250.15, "a", 0, 0, 60.6, 10.6, 100, 50000.0, 50000.0),
    ],
}


def tiny_sources(spark: SparkSession) -> Sources:
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in ROWS.items()}
    return Sources(**frames)
