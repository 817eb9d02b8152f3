"""Ready-made jobs for the individual operators, over the whole store.

Each takes a session and the store's folder and returns a DataFrame; single-time
jobs take their time as an argument with a default inside the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.geo import point_coordinates
from obsframe.functions.timefuncs import TimeGrid, minus_seconds, ntz
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.observations import fetch, fetch_land, series_dimension
from obsframe.operators.pivot import fold_snapshot
from obsframe.operators.resolve import (
    icao_bridge,
    land_bridge,
    provider_lists,
    resolve_icao,
    resolve_wmo,
    serves_at,
    ship_bridge,
)
from obsframe.operators.rules import RuleSet, convert_units, match_first_rule
from obsframe.operators.stations import ICAO, SHIP, WMO, icao_keys, land_keys, ship_keys, station_keys
from obsframe.operators.values import (
    at_metar_times,
    at_ticks,
    by_series_ids,
    current_values,
    realtime_only,
    valid_identity_at_tick,
    validity_period,
    with_series,
)
from obsframe.plans import rulesets
from obsframe.plans.defaults import DEFAULT_METAR_T, DEFAULT_T, hourly_span, metar_span
from obsframe.plans.surface import surface_snapshot
from obsframe.sources.store import Sources

VALUE_COLUMNS = ["observation_master_id", "time_tick", "offset_from_time_tick_s", "observation_value"]


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.from_parquet(spark, source_dir)


# Resolution -------------------------------------------------------------


def land_positions(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Positions of each land station valid after T, with place attributes."""
    s = _sources(spark, source_dir)
    return resolve_wmo(s.wmo_station_identity, s.observation_place, ntz(t))


def airport_positions(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Positions of each airport code valid after T."""
    s = _sources(spark, source_dir)
    return resolve_icao(s.icao_station_identity, s.observation_place, ntz(t))


def ship_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sender id of each trimmed call sign."""
    return ship_bridge(_sources(spark, source_dir).ship_sender).select("station_key", "sender_id")


def station_providers(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Sorted provider ids of every land station, airport and ship at T."""
    s = _sources(spark, source_dir)
    catalog = (
        land_keys(s.wmo_station_identity).select(F.lit(WMO).alias("station_type"), "station_key")
        .unionByName(icao_keys(s.icao_station_identity).select(F.lit(ICAO).alias("station_type"), "station_key"))
        .unionByName(ship_keys(s.ship_sender).select(F.lit(SHIP).alias("station_type"), "station_key"))
    )
    t_col = ntz(t)
    providers = (
        land_bridge(s.wmo_station_identity).filter(serves_at(t_col))
        .select(F.lit(WMO).alias("station_type"), "station_key", F.col("position_id").alias("provider_id"))
        .unionByName(
            icao_bridge(s.icao_station_identity).filter(serves_at(t_col))
            .select(F.lit(ICAO).alias("station_type"), "station_key", F.col("position_id").alias("provider_id"))
        )
        .unionByName(
            ship_bridge(s.ship_sender).select(
                F.lit(SHIP).alias("station_type"), "station_key", F.col("sender_id").alias("provider_id")
            )
        )
    )
    return provider_lists(catalog, providers)


def providers_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each land station's provider list at every hour of the archive.

    Each (station, position) is expanded only over the hours it serves (grid
    times before its latest validity end), then
    folded per (station, hour) together with one empty placeholder per hour, so
    hours without providers give an empty array.
    """
    s = _sources(spark, source_dir)
    times = hourly_span()
    bridge = land_bridge(s.wmo_station_identity).where("last_valid_to is not null")  # an unset end never qualifies
    # The hours a provider serves end at the last grid time before its validity ends.
    last_served = F.least(ntz(times.last), times.floor_on_grid(minus_seconds(F.col("last_valid_to"), 1)))
    hours = F.when(
        last_served >= ntz(times.start), F.sequence(ntz(times.start), last_served, F.expr(f"INTERVAL {times.step_s} SECOND"))
    ).otherwise(F.array().cast("array<timestamp_ntz>"))
    served = bridge.select("station_key", "position_id", F.explode(hours).alias("obs_time"))
    grid = land_keys(s.wmo_station_identity).select("station_key", times.explode())
    rows = served.select("station_key", "obs_time", "position_id").unionByName(grid, allowMissingColumns=True)
    return rows.groupBy("station_key", "obs_time").agg(
        F.array_sort(F.collect_set("position_id")).alias("providers")
    )


def identity_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys of every identity with its WMO number and output station key."""
    s = _sources(spark, source_dir)
    return station_keys(s.wmo_station_identity, s.icao_station_identity, s.ship_sender)


def place_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latitude, longitude and height of every position, rounded to two decimals."""
    place = _sources(spark, source_dir).observation_place
    lat, lon, height = point_coordinates(F.col("stationary_position"))
    return place.select("position_id", lat.alias("lat"), lon.alias("lon"), height.alias("height"), "barometer_height")


# Filters ---------------------------------------------------------------


def values_valid_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surface values whose position had a valid land identity at the value's tick."""
    s = _sources(spark, source_dir)
    kept = valid_identity_at_tick(s.stationary_observation_value, s)
    return kept.select(*VALUE_COLUMNS, "value_version_number", "real_time_store")


def values_of_rule_set(spark: SparkSession, source_dir: str, rules: RuleSet = rulesets.ARCHIVE) -> DataFrame:
    """Surface values whose parameter is one the rule set asks for."""
    s = _sources(spark, source_dir)
    ids = rules.parameter_ids
    v = with_series(s.stationary_observation_value, s, "stationary", ["parameter_id"])
    return v.filter(F.col("parameter_id").isin(ids) if ids else F.lit(False)).select(*VALUE_COLUMNS, "parameter_id")


def realtime_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surface values loaded through the real-time feed."""
    v = realtime_only(_sources(spark, source_dir).stationary_observation_value)
    return v.select(*VALUE_COLUMNS, "value_version_number")


def values_at_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and ship values filed under each whole hour of the archive."""
    s = _sources(spark, source_dir)
    times = hourly_span()
    cols = ["obs_time", "observation_master_id", "offset_from_time_tick_s", "observation_value"]
    land = at_ticks(s.stationary_observation_value, times).select(F.lit("stationary").alias("source"), *cols)
    ships = at_ticks(s.ship_observation_value, times).select(F.lit("ship").alias("source"), *cols)
    return land.unionByName(ships)


def values_at_metar_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surface values answering each :20 and :50 report time of the archive."""
    v = at_metar_times(_sources(spark, source_dir).stationary_observation_value, metar_span())
    return v.select("obs_time", "observation_master_id", "time_tick", "offset_from_time_tick_s", "observation_value")


def values_of_series(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Land and ship values of the listed series at tick T; the list here is every series."""
    s = _sources(spark, source_dir)
    ids = s.series_context.select("observation_master_id")
    cols = ["observation_master_id", "time_tick", "offset_from_time_tick_s", "observation_value"]
    land = by_series_ids(s.stationary_observation_value, ids, ntz(t)).select(F.lit("stationary").alias("source"), *cols)
    ships = by_series_ids(s.ship_observation_value, ids, ntz(t)).select(F.lit("ship").alias("source"), *cols)
    return land.unionByName(ships)


# Derivations -----------------------------------------------------------


def value_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of every surface value with a series."""
    s = _sources(spark, source_dir)
    v = with_series(s.stationary_observation_value, s, "stationary", ["observation_sampling_time_s"])
    return validity_period(v).select("observation_master_id", "time_tick", "offset_s", "sampling_s", "valid_from", "valid_to")


def converted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every surface value with a series, in display units through the unit table."""
    s = _sources(spark, source_dir)
    v = with_series(s.stationary_observation_value, s, "stationary", ["parameter_id"])
    v = v.join(F.broadcast(s.observed_parameter), "parameter_id", "left").withColumnRenamed("parameter_unit", "unit")
    out = convert_units(v, value="observation_value", unit="unit")
    return out.select("observation_master_id", "time_tick", "unit", "display_unit", "display_value")


def current_surface_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current value per surface address, corrections and repeats resolved."""
    return current_values(_sources(spark, source_dir).stationary_observation_value)


# Rule matching and folds -------------------------------------------------


def land_observations_at(sources: Sources, t: str) -> DataFrame:
    """Real-time surface rows at tick T whose series and lookups exist, in canonical form."""
    v = realtime_only(sources.stationary_observation_value).filter(F.col("time_tick") == ntz(t))
    o = v.join(checked_broadcast(series_dimension(sources, "stationary"), sources.series_context), "observation_master_id")
    valid_to = minus_seconds(F.col("time_tick"), F.col("offset_from_time_tick_s"))
    return o.withColumns(
        {
            "valid_to": valid_to,
            "valid_from": minus_seconds(valid_to, F.col("sampling_s")),
            "ref_time": F.col("time_tick"),
            "data_version": F.col("value_version_number"),
        }
    )


def first_rule_matches(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Each land observation at T with the first rule it matches (NULL when none)."""
    obs = land_observations_at(_sources(spark, source_dir), t)
    matched = match_first_rule(obs, rulesets.FIRST_MATCH)
    return matched.select("observation_master_id", "offset_from_time_tick_s", "observation_value", "rule_order", "name")


def land_pivot(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Temperature and wind speed per land station with observations at T."""
    rules = rulesets.TEMPERATURE_WIND
    snap = surface_snapshot(_sources(spark, source_dir), rules, TimeGrid.single(t), (WMO,), include_silent=False)
    return snap.select("station_key", *rules.names)


def _headers(sources: Sources, t: str, metar_t: str) -> DataFrame:
    parts = []
    for st, when in ((WMO, t), (ICAO, metar_t), (SHIP, t)):
        obs = fetch(sources, st, TimeGrid.single(when))
        parts.append(fold_snapshot(obs.withColumn("rule_order", F.lit(None).cast("int")).withColumn("display_value", F.col("value")), RuleSet("none")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_times(spark: SparkSession, source_dir: str, t: str = DEFAULT_T, metar_t: str = DEFAULT_METAR_T) -> DataFrame:
    """The time each station's report refers to: valid_to of its first fetched observation."""
    h = _headers(_sources(spark, source_dir), t, metar_t)
    return h.select("station_type", "station_key", F.col("first.valid_to").alias("report_time"))


def legacy_report_times(spark: SparkSession, source_dir: str, t: str = DEFAULT_T, metar_t: str = DEFAULT_METAR_T) -> DataFrame:
    """Report times by the older formulas, from the first fetched observation: land tick minus
    sampling, airports valid_to minus sampling, ships valid_to minus the offset once more."""
    h = _headers(_sources(spark, source_dir), t, metar_t)
    first = F.col("first")
    legacy = (
        F.when(F.col("station_type") == WMO, minus_seconds(first["store_time"], first["sampling_s"]))
        .when(F.col("station_type") == ICAO, minus_seconds(first["valid_to"], first["sampling_s"]))
        .otherwise(minus_seconds(first["valid_to"], first["offset_s"]))
    )
    return h.select("station_type", "station_key", legacy.alias("report_time"))


def ship_positions(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Each reporting ship's position at T: that of its first fetched observation."""
    obs = fetch(_sources(spark, source_dir), SHIP, TimeGrid.single(t))
    h = fold_snapshot(obs.withColumn("rule_order", F.lit(None).cast("int")).withColumn("display_value", F.col("value")), RuleSet("none"))
    return h.select("station_key", F.col("first.lat").alias("lat"), F.col("first.lon").alias("lon"))


def ship_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ship's position at every hour it reported, with the number of observations."""
    obs = fetch(_sources(spark, source_dir), SHIP, hourly_span())
    h = fold_snapshot(obs.withColumn("rule_order", F.lit(None).cast("int")).withColumn("display_value", F.col("value")), RuleSet("none"))
    return h.select(
        "station_key", "obs_time", F.col("first.lat").alias("lat"), F.col("first.lon").alias("lon"), F.col("n_values").alias("n_obs")
    )


def land_status(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Every land station at T: whether anything was fetched, and its environment id."""
    snap = surface_snapshot(_sources(spark, source_dir), RuleSet("none"), TimeGrid.single(t), (WMO,), with_coordinates=False)
    return snap.select("station_key", "has_data", "environment_id")


def land_status_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per land station and hour with fetched values: how many, and the first one's automation code."""
    obs = fetch_land(_sources(spark, source_dir), hourly_span(), lookups="left")
    h = fold_snapshot(obs.withColumn("rule_order", F.lit(None).cast("int")).withColumn("display_value", F.col("value")), RuleSet("none"))
    return h.select("station_key", "obs_time", "n_values", F.col("first.automation_code").alias("environment_id"))


def completed_temperatures(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Every land station at T with its latest parameter-1 value in kelvin; stations without one
    are padded with has_data false and NULL."""
    sources = _sources(spark, source_dir)
    values = sources.stationary_observation_value.where((F.col("time_tick") == ntz(t)) & F.col("observation_value").isNotNull())
    series = sources.series_context.where("platform = 'stationary' and parameter_id = 1").select("observation_master_id", "position_id")
    serving = land_bridge(sources.wmo_station_identity).where(serves_at(ntz(t))).select("station_key", "position_id")
    stations = serving.join(series, "position_id").select("station_key", "observation_master_id")
    latest = F.max(
        F.struct("value_version_number", minus_seconds(F.col("time_tick"), F.col("offset_from_time_tick_s")), "observation_master_id", F.col("observation_value").alias("value"))
    )
    found = values.join(stations, "observation_master_id").groupBy("station_key").agg(latest.alias("latest"))
    found = found.select("station_key", ntz(t).alias("obs_time"), F.col("latest.value").alias("temperature"))
    catalog = land_keys(sources.wmo_station_identity).select("station_key")
    joined = catalog.join(found, "station_key", "left")
    return joined.select(
        "station_key",
        F.coalesce(F.col("obs_time"), ntz(t)).alias("obs_time"),
        F.col("temperature").isNotNull().alias("has_data"),
        "temperature",
    )


# Canonical observations ---------------------------------------------------


def land_observations(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Joined surface values of all land stations at hour T, in canonical form (unconverted)."""
    obs = fetch(_sources(spark, source_dir), WMO, TimeGrid.single(t))
    return obs.select(
        "station_key", "provider_id", "observation_master_id", "parameter_id", "level_type", "level_from",
        "level_to", "statistics_type", "value", "unit", "data_version", "valid_from", "valid_to", "ref_time",
    )


def airport_observations(spark: SparkSession, source_dir: str, t: str = DEFAULT_METAR_T) -> DataFrame:
    """Joined airport values for report time T, in canonical form."""
    obs = fetch(_sources(spark, source_dir), ICAO, TimeGrid.single(t))
    return obs.select(
        "station_key", "provider_id", "observation_master_id", "parameter_id", "level_type", "level_from",
        "statistics_type", "value", "unit", "data_version", "valid_from", "valid_to", "ref_time",
    )


def ship_observations(spark: SparkSession, source_dir: str, t: str = DEFAULT_T) -> DataFrame:
    """Joined ship values at hour T with each row's own rounded coordinates."""
    obs = fetch(_sources(spark, source_dir), SHIP, TimeGrid.single(t))
    return obs.select(
        "station_key", "provider_id", "observation_master_id", "lat", "lon", "parameter_id", "level_type",
        "statistics_type", "value", "unit", "data_version", "valid_from", "valid_to", "ref_time",
    )


def normalized_observations(sources: Sources) -> DataFrame:
    """All three value tables as one long canonical observation table.

    A row is kept when its series exists and fits the table; missing lookups
    give NULLs. Surface rows take their coordinates from the position's place,
    ship and upper-air rows their own.
    """
    from obsframe.schemas import OBSERVATION

    lat, lon, _ = point_coordinates(F.col("stationary_position"))
    places = checked_broadcast(
        sources.observation_place.select(F.col("position_id").alias("provider_id"), lat.alias("place_lat"), lon.alias("place_lon")),
        sources.observation_place,
    )
    parts = []
    for table, platform in (
        ("stationary_observation_value", "stationary"),
        ("ship_observation_value", "ship"),
        ("aerosond_observation_value", "aerosond"),
    ):
        v = getattr(sources, table)
        dim = checked_broadcast(series_dimension(sources, platform, how="left"), sources.series_context)
        o = v.join(dim, "observation_master_id")
        if platform == "stationary":
            o = o.join(places, "provider_id", "left").withColumns({"lat": F.col("place_lat"), "lon": F.col("place_lon")})
        if platform == "aerosond":
            lp = F.broadcast(sources.level_parameter.select("level_parameter_id", F.col("unit_name").alias("level_unit")))
            o = o.join(lp, "level_parameter_id", "left").withColumn("level_type", F.col("level_parameter_id") + 1000)
        valid_to = minus_seconds(F.col("time_tick"), F.col("offset_from_time_tick_s"))
        o = o.select(
            F.lit(platform).alias("station_type"),
            "provider_id",
            "observation_master_id",
            "lat",
            "lon",
            "parameter_id",
            F.col("level_type").cast("int").alias("level_type"),
            "level_from",
            "level_to",
            "level_unit",
            "statistics_type",
            F.col("observation_value").alias("value"),
            "unit",
            "quality",
            F.col("station_operating_mode").alias("automation_code"),
            F.col("value_version_number").alias("data_version"),
            minus_seconds(valid_to, F.col("sampling_s")).alias("valid_from"),
            valid_to.alias("valid_to"),
            F.col("time_tick").alias("store_time"),
            F.col("sampling_s"),
            F.col("offset_from_time_tick_s").cast("long").alias("offset_s"),
        )
        parts.append(o)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*[F.col(f.name).cast(f.dataType) for f in OBSERVATION.fields])


def normalized_observation_table(spark: SparkSession, source_dir: str, out_path: str | None = None) -> DataFrame:
    """The canonical observation table, written partitioned by tick date and read back.

    Values are gathered by date as they are stored, before the lookups make
    their rows several times as wide.
    """
    from obsframe.plans.tables import gathered_by_date, read_table, write_by_date
    from obsframe.schemas import OBSERVATION
    from obsframe.session import new_work_dir

    path = out_path or new_work_dir(spark, "observations") + "/table"
    sources = _sources(spark, source_dir)
    values = {name: gathered_by_date(getattr(sources, name), "time_tick") for name in sources.table_names() if name.endswith("_observation_value")}
    write_by_date(normalized_observations(sources.replace(**values)), path, time_col="store_time", gathered=True)
    return read_table(spark, path, OBSERVATION.fieldNames())


def value_table_checks(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Counts per value table (rows, orphans, repeats, superseded versions, NULL values).

    Orphan rows are written to a quarantine table, one folder per value table. Files
    without the declared columns and types end the job.
    """
    from obsframe.operators.values import orphans, table_checks
    from obsframe.session import new_work_dir

    tables = ["stationary_observation_value", "ship_observation_value", "aerosond_observation_value"]
    s = Sources.verified_parquet(spark, source_dir, [*tables, "series_context"])
    base = quarantine_path or new_work_dir(spark, "quarantine")
    for table in tables:
        orphans(s, table).write.mode("overwrite").parquet(f"{base}/{table}")
    out = table_checks(s, tables[0])
    for table in tables[1:]:
        out = out.unionByName(table_checks(s, table))
    return out


def daily_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report availability of every land station on every day of the archive.

    Per station and day: the whole hours with at least one fetched value,
    those whose first value came from an automatic station (operating mode 1),
    and the values fetched. Days without reports give zeros. Built on the
    hourly status fold, so a day costs one more aggregation of per-hour rows.
    """
    s = _sources(spark, source_dir)
    times = hourly_span()
    obs = fetch_land(s, times)
    hours = fold_snapshot(
        obs.withColumn("rule_order", F.lit(None).cast("int")).withColumn("display_value", F.col("value")), RuleSet("none")
    )
    per_day = hours.groupBy("station_key", F.to_date("obs_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("hours_with_data"),
        F.count(F.when(F.col("first.automation_code") == 1, F.lit(1))).alias("automatic_hours"),
        F.sum("n_values").alias("n_values"),
    )
    days = F.explode(F.sequence(F.to_date(ntz(times.start)), F.to_date(ntz(times.last)))).alias("obs_date")
    grid = land_keys(s.wmo_station_identity).select("station_key", days)
    out = grid.join(per_day, ["station_key", "obs_date"], "left")
    return out.select(
        "station_key",
        "obs_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hours_with_data", "automatic_hours", "n_values")],
    )
