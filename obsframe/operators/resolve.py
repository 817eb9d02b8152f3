"""Resolution of catalog stations to the providers that report for them.

A land station or airport is served by the positions of its identity rows
whose validity ends after the requested time T; a ship by every sender id
registered under its call sign. The bridges here carry, per (key, provider),
the latest validity end, so one comparison against T decides, for any number
of requested times at once, whether the provider serves the key at T.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsframe.functions.geo import point_coordinates
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.stations import icao_identity, land_identity, ship_key


def _bridge(identity: DataFrame) -> DataFrame:
    """(station_key, position_id, last_valid_to): distinct providers with their latest validity end."""
    return identity.groupBy("station_key", "position_id").agg(F.max("validtime_to").alias("last_valid_to"))


def land_bridge(wmo_identity: DataFrame) -> DataFrame:
    return _bridge(land_identity(wmo_identity))


def icao_bridge(icao_table: DataFrame) -> DataFrame:
    return _bridge(icao_identity(icao_table))


def ship_bridge(ship_sender: DataFrame) -> DataFrame:
    """(station_key, sender_id): every sender of a call sign; ships have no validity test."""
    return ship_sender.select(ship_key(F.col("ship_id")).alias("station_key"), "sender_id").distinct()


def serves_at(t: Column) -> Column:
    """The bridge row's provider serves its key at ``t`` (an unset end never qualifies)."""
    return F.col("last_valid_to") > t


def validity_intervals(identity_table: DataFrame) -> DataFrame:
    """(position_id, validtime_from, validtime_to) of an identity table, for tick validity tests."""
    return identity_table.select("position_id", "validtime_from", "validtime_to").distinct()


def keep_valid_at_tick(values: DataFrame, identity_table: DataFrame, position: str, tick: str) -> DataFrame:
    """Keep value rows whose position has an identity row valid at the tick (both ends inclusive).

    A semi join: each value row is kept once, however many identity rows
    qualify, so positions shared by several identities never duplicate values.
    """
    iv = checked_broadcast(
        validity_intervals(identity_table).select(
            F.col("position_id").alias("__iv_position"),
            F.col("validtime_from").alias("__iv_from"),
            F.col("validtime_to").alias("__iv_to"),
        ),
        identity_table,
    )
    cond = (
        (values[position] == F.col("__iv_position"))
        & (F.col("__iv_from") <= values[tick])
        & (F.col("__iv_to") >= values[tick])
    )
    return values.join(iv, cond, "left_semi")


def resolve_positions(identity: DataFrame, place: DataFrame, t: Column) -> DataFrame:
    """Positions of each key valid after ``t`` that have a place row, with place attributes.

    Name and validity come from the identity row with the smallest validtime_from
    among equal (key, position).
    """
    valid = identity.filter(F.col("validtime_to") > t)
    first = F.min(F.struct("validtime_from", "validtime_to", "name")).alias("first")
    per_position = valid.groupBy("station_key", "position_id").agg(first)
    lat, lon, height = point_coordinates(F.col("stationary_position"))
    places = place.select(
        "position_id", lat.alias("lat"), lon.alias("lon"), height.alias("height"), "barometer_height"
    )
    return per_position.join(checked_broadcast(places, place), "position_id").select(
        "station_key",
        "position_id",
        F.col("first.name").alias("name"),
        "lat",
        "lon",
        "height",
        "barometer_height",
        F.col("first.validtime_from").alias("validtime_from"),
        F.col("first.validtime_to").alias("validtime_to"),
    )


def resolve_wmo(wmo_identity: DataFrame, place: DataFrame, t: Column) -> DataFrame:
    return resolve_positions(land_identity(wmo_identity), place, t)


def resolve_icao(icao_table: DataFrame, place: DataFrame, t: Column) -> DataFrame:
    return resolve_positions(icao_identity(icao_table), place, t).drop(
        "barometer_height", "validtime_from", "validtime_to"
    )


def served_places(bridge: DataFrame, place: DataFrame) -> DataFrame:
    """(station_key, places): each key's positions that have a place, the smallest first; see ``first_place_at``.

    One row per key, however many times are asked for, so it joins to rows of
    any number of times as the small side. A key without any place has no row.
    """
    lat, lon, _ = point_coordinates(F.col("stationary_position"))
    places = place.select("position_id", lat.alias("lat"), lon.alias("lon"))
    served = bridge.join(checked_broadcast(places, place), "position_id")
    entry = F.struct("position_id", "lat", "lon", "last_valid_to")
    return served.groupBy("station_key").agg(F.array_sort(F.collect_list(entry)).alias("places"))


def first_place_at(t: Column, coordinate: str) -> Column:
    """``lat`` or ``lon`` of the smallest of a row's ``places`` that serves its key at ``t``; NULL if none does."""
    serving = F.filter("places", lambda place: place["last_valid_to"] > t)
    return F.get(serving, F.lit(0))[coordinate]


def provider_lists(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """Sorted distinct provider ids per catalog station; an empty array when none resolve.

    ``catalog`` has (station_type, station_key), ``providers`` has
    (station_type, station_key, provider_id). The list is per station, so its
    size is the station's own provider count, not a share of the data.
    """
    lists = providers.groupBy("station_type", "station_key").agg(
        F.array_sort(F.collect_set("provider_id")).alias("providers")
    )
    return catalog.join(lists, ["station_type", "station_key"], "left").select(
        "station_type",
        "station_key",
        F.coalesce(F.col("providers"), F.array().cast("array<bigint>")).alias("providers"),
    )
