"""Answers to users' requests: their own stations, at their own times, under their own rules.

Requests share work. What is computed belongs to a rule file, a station and a
time; popular lists, and the same station in several lists, are looked up in
it, so asking again for what someone else asked for costs only the answer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsframe.functions.formats import MISSING_CELL, c_fixed6, with_c_fixed1
from obsframe.functions.timefuncs import ntz
from obsframe.operators.joins import checked_broadcast
from obsframe.operators.observations import SOUNDING
from obsframe.operators.requested import fetch_requested
from obsframe.operators.resolve import icao_bridge, land_bridge, serves_at, ship_bridge
from obsframe.operators.rule_index import TESTED, index_rules, matching_rules, with_deltas
from obsframe.operators.rules import converted_value
from obsframe.operators.stations import FAR_FUTURE, ICAO, SHIP, WMO
from obsframe.plans.defaults import SPAN_END
from obsframe.plans.operator_jobs import normalized_observations
from obsframe.schemas import LEVEL
from obsframe.session import stored
from obsframe.sources.store import Sources
from obsframe.sources.user_files import UserFiles

#: What is computed together: a station's values of one day. All later steps keep to it, so values travel once.
STATION_DAY = ["station_type", "station_key", "day"]

#: What one computed answer belongs to.
ANSWER = [*STATION_DAY, "obs_time", "rule_file_id"]

#: Listed stations are wide rows and grow with users and their lists: beyond this many they are joined by shuffle.
FEW_ROWS = 200_000


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("obs_time"))


def _ruled_values(sources: Sources, requests: DataFrame, stations: DataFrame, rules: DataFrame, kinds: dict[str, str], fed: Callable[[Column], Column]) -> DataFrame:
    """Values of all answers whose parameter their rule file names, with what they feed: ``fed`` of the rules that they match.

    ``kinds`` names, for each station type, what is fetched for it. Whether
    anyone asked for a station at a time is decided beside the value, from the
    lists that have the station and those asked for at the time: pairs of
    stations and times would be far more than there are values. Rules are matched
    there too, since what they test is most of a row. So a value is sent once,
    without that, however many rule files ask for it. The result is partitioned
    by ``STATION_DAY``.
    """
    listed = stations.filter(F.col("station_key").isNotNull()).groupBy("station_type", "station_key").agg(F.collect_set("list_id").alias("lists"))
    times = requests.select("obs_time").distinct()
    parts = [fetch_requested(sources, kind, listed.filter(F.col("station_type") == station_type), times) for station_type, kind in kinds.items()]
    values = reduce(DataFrame.unionByName, parts)

    by_file = requests.groupBy("obs_time", "rule_file_id").agg(F.collect_set("list_id").alias("lists"))
    asked = by_file.groupBy("obs_time").agg(F.collect_list(F.struct("rule_file_id", "lists")).alias("asked"))
    found = values.join(checked_broadcast(listed, stations, max_rows=FEW_ROWS), ["station_type", "station_key"]).join(checked_broadcast(asked, requests), "obs_time")
    askers = F.filter("asked", lambda file: F.arrays_overlap(file["lists"], F.col("lists")))
    found = found.withColumn("rule_file_ids", askers["rule_file_id"]).filter(F.size("rule_file_ids") > 0).drop("asked", "lists")

    by_parameter = index_rules(rules).groupBy("parameter_id").agg(F.map_from_entries(F.collect_list(F.struct("rule_file_id", "rules"))).alias("files"))
    found = with_deltas(found).join(checked_broadcast(by_parameter, rules), "parameter_id")
    naming = F.filter("rule_file_ids", lambda file: F.map_contains_key("files", file))
    ruled = F.transform(naming, lambda file: F.struct(file.alias("rule_file_id"), fed(matching_rules(F.try_element_at("files", file))).alias("fed")))
    found = found.withColumn("ruled", ruled).filter(F.size("ruled") > 0)
    found = _with_day(found).repartition(*STATION_DAY).withColumn("display_value", converted_value(F.col("value"), F.col("unit")))
    return found.drop("rule_file_ids", "files").select("*", F.inline("ruled"))


def _answers(requests: DataFrame, stations: DataFrame, computed: DataFrame) -> DataFrame:
    """One row per request and station of its list, with the ``answer`` computed for it (``ANSWER``, answer), if any.

    A station's answers of a day meet the station once for each list and day
    that are asked for. Only then come the requests, which are narrow rows: what
    is returned grows with requests times stations, but is not sent anywhere.
    """
    answers = computed.groupBy(*STATION_DAY).agg(F.map_from_entries(F.collect_list(F.struct(F.struct("rule_file_id", "obs_time"), "answer"))).alias("answers"))
    requests = _with_day(requests)
    days = requests.select("list_id", "day").distinct()
    rows = stations.join(checked_broadcast(days, requests), "list_id").join(answers.hint("merge"), STATION_DAY, "left")
    rows = rows.join(checked_broadcast(requests), ["list_id", "day"])
    return rows.withColumn("answer", F.try_element_at("answers", F.struct("rule_file_id", "obs_time"))).withColumn("has_data", F.col("answer").isNotNull())


def plot_lines(sources: Sources, files: UserFiles) -> DataFrame:
    """The text line of every station of every request's list.

    A line reads key|date|clock|lat|lon and one cell for each valid rule of the
    request's file, in the order of the rules. A value feeds the first rule it
    matches; of a cell's values the newest version counts. Date and clock are
    those of the earliest value found, else the requested time; ships are where
    their first value was taken, all others where the list has them.
    """
    stations, rules = stored(files.stations(), "stations"), stored(files.rules(), "rules")
    values = _ruled_values(sources, files.plot_request, stations, rules, {WMO: WMO, ICAO: ICAO, SHIP: SHIP}, lambda matches: F.get(matches, F.lit(0))["position"])

    newest = F.struct("data_version", "valid_to", "observation_master_id", "value", "display_value")
    cells = values.withColumnRenamed("fed", "position").groupBy(*ANSWER, "position").agg(
        F.max(F.when(F.col("value").isNotNull(), newest))["display_value"].alias("cell"),
        F.min(F.struct("data_version", "valid_to", "observation_master_id", "value", "lat", "lon")).alias("first"),
        F.min("valid_to").alias("earliest"),
    )
    found = with_c_fixed1(cells, "cell", "text", MISSING_CELL).groupBy(*ANSWER).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("position").isNotNull(), F.struct("position", "text")))).alias("texts"),
        F.min("first").alias("first"),
        F.min("earliest").alias("earliest"),
    )
    sizes = rules.groupBy("rule_file_id").agg(F.max("position").alias("n_rules"))
    texts = F.transform(F.sequence(F.lit(1), F.col("n_rules")), lambda position: F.coalesce(F.try_element_at("texts", position), F.lit(MISSING_CELL)))
    answer = F.struct("earliest", "first.lat", "first.lon", F.concat_ws("|", texts).alias("cells"))
    computed = found.join(checked_broadcast(sizes, rules), "rule_file_id").select(*ANSWER, answer.alias("answer"))

    no_cells = sizes.select("rule_file_id", F.concat_ws("|", F.array_repeat(F.lit(MISSING_CELL), F.col("n_rules"))).alias("no_cells"))
    rows = _answers(files.plot_request.join(checked_broadcast(no_cells, rules), "rule_file_id", "left"), stations, computed)
    at = F.coalesce("answer.earliest", "obs_time")
    is_ship = F.col("station_type") == SHIP
    places = (F.coalesce(F.when(is_ship, F.col(f"answer.{c}")).otherwise(F.col(c)), F.lit(0.0)) for c in ("lat", "lon"))
    line = F.concat_ws(
        "|", F.coalesce("station_key", F.lit("")), F.date_format(at, "yyyy-MM-dd"), F.date_format(at, "HH:mm:ss"),
        *(c_fixed6(place.cast("float").cast("double")) for place in places), F.coalesce("answer.cells", "no_cells"),
    )
    return rows.select("request_id", "station_id", "station_type", "station_key", "has_data", line.alias("line"))


def requested_profiles(sources: Sources, files: UserFiles) -> DataFrame:
    """The upper-air profile of every station of every request's list.

    Each value found within three hours of the requested time makes one level
    for every rule of the request's file that it matches. Airports, ships and
    stations without balloons have no levels.
    """
    stations, rules = stored(files.stations(), "stations"), stored(files.rules(), "rules")
    values = _ruled_values(sources, files.plot_request, stations, rules, {WMO: SOUNDING}, lambda matches: F.transform(matches, lambda rule: F.struct(rule["rule_order"], rule["name"])))
    levels = F.transform("fed", lambda rule: F.struct(
        rule["rule_order"].alias("rule_order"), "level_from", "valid_to", F.col("display_value").alias("value"), "lat", "lon", rule["name"].alias("name"),
    ))
    found = values.groupBy(*ANSWER).agg(F.array_sort(F.flatten(F.collect_list(levels))).alias("levels"))
    profile = F.transform("levels", lambda level: F.struct(*(level[name].alias(name) for name in LEVEL.names)))
    rows = _answers(files.plot_request, stations, found.select(*ANSWER, F.struct(profile.alias("levels")).alias("answer")))
    return rows.select(
        "request_id", "station_id", "station_type", "station_key", "has_data", F.coalesce("answer.levels", F.array()).alias("levels")
    )


def answered_plots(spark: SparkSession, folder: str) -> DataFrame:
    return plot_lines(Sources.from_parquet(spark, folder), UserFiles.from_parquet(spark, folder))


def answered_soundings(spark: SparkSession, folder: str) -> DataFrame:
    return requested_profiles(Sources.from_parquet(spark, folder), UserFiles.from_parquet(spark, folder))


def listed_stations(sources: Sources, files: UserFiles, now: Column) -> DataFrame:
    """What the store knows of every station of every list.

    ``is_known``: its key occurs among the identities of its type, valid or
    not. ``n_providers`` serve it at ``now``; ``last_tick`` is the latest time
    under which any of them filed a value. ``n_same``: how often the list has
    this type and key. Values are reduced to one tick a series before anything
    is joined.
    """
    bridges = {
        WMO: (land_bridge(sources.wmo_station_identity), "position_id", "stationary", sources.stationary_observation_value),
        ICAO: (icao_bridge(sources.icao_station_identity), "position_id", "stationary", sources.stationary_observation_value),
        SHIP: (ship_bridge(sources.ship_sender).withColumn("last_valid_to", ntz(FAR_FUTURE)), "sender_id", "ship", sources.ship_observation_value),
    }
    known = []
    for station_type, (bridge, provider, platform, values) in bridges.items():
        latest = values.groupBy("observation_master_id").agg(F.max("time_tick").alias("tick"))
        series = sources.series_context.filter(F.col("platform") == platform).join(latest, "observation_master_id")
        ticks = series.groupBy(provider).agg(F.max("tick").alias("tick"))
        serves = F.coalesce(serves_at(now), F.lit(False))
        known.append(bridge.join(ticks, provider, "left").groupBy("station_key").agg(
            F.count_if(serves).cast("int").alias("n_providers"), F.max(F.when(serves, F.col("tick"))).alias("last_tick")
        ).select(F.lit(station_type).alias("station_type"), "*"))
    identities = known[0].unionByName(known[1]).unionByName(known[2]).withColumn("is_known", F.lit(True))

    stations = stored(files.stations(), "stations")
    same = stations.groupBy("list_id", "station_type", "station_key").agg(F.count("*").alias("n_same"))
    found = stations.join(same, ["list_id", "station_type", "station_key"], "left").join(identities, ["station_type", "station_key"], "left")
    return found.select(
        "list_id", "station_id", "station_type", "station_key", F.coalesce("is_known", F.lit(False)).alias("is_known"),
        F.coalesce("n_providers", F.lit(0)).alias("n_providers"), "last_tick", F.coalesce("n_same", F.lit(1)).alias("n_same"),
    )


def matched_counts(observations: DataFrame, rules: DataFrame) -> DataFrame:
    """How many of ``observations`` (canonical, with ``ref_time``) each rule of every file matches, and matches first.

    Values are first counted by what rules can tell apart: a field that no rule
    for the parameter asks about, or a value that none asks for, is left out,
    which changes no match. So a few rows per parameter meet the rules, however
    many values there are.
    """
    asked = rules.groupBy("parameter_id").agg(*(F.collect_set(name).alias(f"asked_{name}") for name in TESTED))
    told_apart = {name: F.when(F.array_contains(f"asked_{name}", F.col(name)), F.col(name)) for name in TESTED}
    kinds = with_deltas(observations).join(checked_broadcast(asked, rules), "parameter_id").select("parameter_id", *(c.alias(n) for n, c in told_apart.items()))
    counted = kinds.groupBy("parameter_id", *TESTED).agg(F.count("*").alias("n"))
    matches = counted.join(checked_broadcast(index_rules(rules), rules), "parameter_id").select("rule_file_id", "n", F.posexplode(matching_rules()).alias("place", "rule"))
    totals = matches.groupBy("rule_file_id", F.col("rule.position").alias("position")).agg(
        F.sum("n").alias("n_matched"), F.sum(F.when(F.col("place") == 0, F.col("n"))).alias("n_first")
    )
    found = rules.join(totals, ["rule_file_id", "position"], "left")
    return found.select("rule_file_id", "rule_order", "name", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_matched", "n_first")))


def station_list_report(spark: SparkSession, folder: str, now: str = SPAN_END) -> DataFrame:
    return listed_stations(Sources.from_parquet(spark, folder), UserFiles.from_parquet(spark, folder), ntz(now))


def rule_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ages in rules count from the tick, for ships from the end of the value's validity."""
    observations = normalized_observations(Sources.from_parquet(spark, folder))
    since = F.when(F.col("station_type") == "ship", F.col("valid_to")).otherwise(F.col("store_time"))
    rules = stored(UserFiles.from_parquet(spark, folder).rules(), "rules")
    return matched_counts(observations.withColumn("ref_time", since), rules)
