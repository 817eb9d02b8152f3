"""Fetching values for stations and times that are given as rows.

The fetchers of ``observations`` answer an evenly spaced grid of times. Requests
name their times one by one, so here the asked times, which are few beside the
values, are joined to the value table first. What each station type may read
is as there.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.geo import round2
from obsframe.functions.timefuncs import TimeGrid, floor_hour, minus_seconds, ntz, plus_seconds, seconds_between
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.observations import BAND_S, FETCHED, SOUNDING, fetch, sounding_rows
from obsframe.operators.stations import ICAO, SHIP
from obsframe.sources.store import Sources


def _span(time: Column) -> Column:
    return F.floor(seconds_between(ntz("2000-01-01"), time) / (2 * BAND_S))


def _with_times_around(values: DataFrame, times: DataFrame) -> DataFrame:
    """One row per value and asked time (``obs_time``) within three hours of its tick, both bounds included.

    Time is cut into spans as long as that band, so each time is looked up in two of them.
    """
    spans = F.sequence(_span(minus_seconds(F.col("obs_time"), BAND_S)), _span(plus_seconds(F.col("obs_time"), BAND_S)))
    by_span = times.withColumn("span", F.explode(spans)).groupBy("span").agg(F.collect_set("obs_time").alias("times"))
    near = F.filter("times", lambda time: F.abs(seconds_between(time, F.col("time_tick"))) <= BAND_S)
    found = values.withColumn("span", _span(F.col("time_tick"))).join(checked_broadcast(by_span, times), "span")
    return found.withColumn("obs_time", F.explode(near)).drop("span", "times")


def fetch_requested(sources: Sources, station_type: str, stations: DataFrame, times: DataFrame) -> DataFrame:
    """Canonical observations (``FETCHED``) of ``stations`` (station_key) of one type at any of ``times`` (distinct obs_time).

    For airports, times between the asked ones may come too. ``SOUNDING`` reads
    the balloons of land stations with ticks within three hours of the time, with coordinates rounded
    as those of ships are.
    """
    first, last = times.agg(F.min("obs_time"), F.max("obs_time")).first()
    if station_type == SOUNDING:
        band = F.col("time_tick").between(minus_seconds(F.lit(first), BAND_S), plus_seconds(F.lit(last), BAND_S)) if first else F.lit(False)
        found = sounding_rows(sources, _with_times_around(sources.aerosond_observation_value.filter(band), times), stations)
        return found.withColumns({place: round2(F.col(place)) for place in ("lat", "lon")}).select(*FETCHED)
    table = "ship_observation_value" if station_type == SHIP else "stationary_observation_value"
    tick = plus_seconds(floor_hour(F.col("obs_time")), 3600) if station_type == ICAO else F.col("obs_time")
    ticks = times.select(tick.alias("time_tick")).distinct()
    asked = getattr(sources, table).join(checked_broadcast(ticks, times), "time_tick", "left_semi")
    seconds = TimeGrid(first, last + timedelta(seconds=1), 1) if first else TimeGrid.single(datetime(2000, 1, 1))
    return fetch(sources.replace(**{table: asked}), station_type, seconds, stations).select(*FETCHED)
