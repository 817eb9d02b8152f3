"""Users' requests, station lists and rule files against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from obsframe.plans.corrections import snapshot_corrections
from obsframe.plans.user_requests import answered_plots, answered_soundings, plot_lines, rule_file_report, station_list_report
from obsframe.schemas import USER_SCHEMAS
from obsframe.sources.user_files import UserFiles
from tests.compare import rows_of
from tests.tiny_store import T12, tiny_sources

HOUR = dt.timedelta(hours=1)
NOW = dt.datetime(2025, 3, 31, 23)


def seconds(n):
    return dt.timedelta(seconds=n)


def number(text):
    try:
        return float(text)
    except ValueError:
        return None


def coordinate(text):
    found = re.fullmatch(r"\s*(\d+) (\d+)([NSEW])\s*", text)
    return (int(found[1]) + int(found[2]) / 60) * (-1 if found[3] in "SW" else 1) if found else number(text)


def round2(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def nulls_first(row):
    return [(x is not None, x) if x is not None else (False,) for x in row]


class Store:
    """The tables as lists of rows, with the look-ups that the loops below need."""

    def __init__(self, folder):
        self.folder = folder
        names = {t: {r[f"{t}_id"]: r for r in self.rows(t)} for t in ("statistics_formula", "level_combination", "level_parameter")}
        units = {r["parameter_id"]: r["parameter_unit"] for r in self.rows("observed_parameter")}
        self.series, self.at_provider = {}, defaultdict(list)
        for s in self.rows("series_context"):
            level = names["level_combination"].get(s["level_combination_id"]) or {}
            s |= {"unit": units.get(s["parameter_id"]), "has_unit": s["parameter_id"] in units,
                  "stat": (names["statistics_formula"].get(s["statistics_formula_id"]) or {}).get("statistics_formula_name")}
            if level:
                s |= {"type": level["level_parameter_id"] + 1000, "from": level["level_from"], "to": level["level_to"]}
            s["whole"] = s["has_unit"] and s["stat"] is not None and (s["platform"] == "aerosond" or bool(level))
            self.series[s["observation_master_id"]] = s
            self.at_provider[s["platform"], s["sender_id"] if s["platform"] == "ship" else s["position_id"]].append(s["observation_master_id"])
        self.values = {t: defaultdict(list) for t in ("stationary", "ship", "aerosond")}
        for table, by_series in self.values.items():
            for v in self.rows(f"{table}_observation_value"):
                by_series[v["observation_master_id"]].append(v)
        self.land, self.airports, self.ships = defaultdict(list), defaultdict(list), defaultdict(set)
        for r in self.rows("wmo_station_identity"):
            self.land[str(r["wmo_block_number"] * 1000 + r["wmo_station_number"])].append(r)
        for r in self.rows("icao_station_identity"):
            self.airports[r["icao_code"]].append(r)
        for r in self.rows("ship_sender"):
            self.ships[r["ship_id"].strip(" ")].add(r["sender_id"])

    def rows(self, table):
        return pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()

    def providers(self, kind, key, t):
        if kind == "SHIP":
            return self.ships.get(key, set())
        rows = (self.land if kind == "WMO" else self.airports).get(key, [])
        return {r["position_id"] for r in rows if r["validtime_to"] and r["validtime_to"] > t}

    def valid(self, kind, provider, tick):
        everyone = self.land if kind == "WMO" else self.airports
        self.intervals = getattr(self, "intervals", {})
        if kind not in self.intervals:
            self.intervals[kind] = defaultdict(list)
            for rows in everyone.values():
                for r in rows:
                    self.intervals[kind][r["position_id"]].append((r["validtime_from"], r["validtime_to"]))
        return any(a <= tick <= b for a, b in self.intervals[kind][provider] if b)

    def found(self, kind, key, t, sounding=False):
        """Values of a station at a time, as dicts with the fields that rules test."""
        table = "ship" if kind == "SHIP" else "aerosond" if sounding else "stationary"
        tick = t.replace(minute=0) + HOUR if kind == "ICAO" else t
        for provider in self.providers(kind, key, t):
            if kind != "SHIP" and not sounding and not self.valid(kind, provider, tick):
                continue
            for series in self.at_provider[table, provider]:
                s = self.series[series]
                for v in self.values[table].get(series, []) if s["whole"] else []:
                    if abs(v["time_tick"] - tick) > (3 * HOUR if sounding else seconds(0)) or not v.get("real_time_store", True):
                        continue
                    to = v["time_tick"] - seconds(v["offset_from_time_tick_s"])
                    if kind != "ICAO" or to == t:
                        yield self.value(s, v, to if kind in ("SHIP", "ICAO") else t)

    @staticmethod
    def value(s, v, since):
        to = v["time_tick"] - seconds(v["offset_from_time_tick_s"])
        level = {"type": v["level_parameter_id"] + 1000, "from": v["level_from"], "to": v["level_to"]} if "level_parameter_id" in v else s
        after = int((to - since).total_seconds())
        return {
            "parameter_id": s["parameter_id"], "level_type": level.get("type"), "level_from": level.get("from"), "level_to": level.get("to"),
            "statistics_type": s["stat"], "data_version": v["value_version_number"], "unit": s["unit"],
            "valid_from_delta": after - s["observation_sampling_time_s"], "valid_to_delta": after,
            "value": v["observation_value"], "valid_to": to, "id": s["observation_master_id"],
            "lat": round2(v.get("lat")), "lon": round2(v.get("lon")),
        }

    def lists(self):
        """list -> stations (number, type, key, lat, lon)."""
        lists, kind = defaultdict(list), {}
        for row in sorted(self.rows("station_list_line"), key=lambda r: r["line_id"]):
            line, of = row["line"], row["list_id"]
            if "obssource" in line:
                kind[of] = next((k for k in ("FLIGHT", "SHIP", "ICAO") if k in line), "WMO")
            elif line.strip(" "):
                f = line.split(";")
                if len(f) == 1:
                    f = line.split(",")
                    station = ("WMO", str(int(f[0])), coordinate(f[2]), coordinate(f[3]))
                elif kind.get(of, "WMO") == "WMO":
                    station = ("WMO", str(int(f[0]) * 1000 + int(f[1])), coordinate(f[3]), coordinate(f[4]))
                else:
                    station = ("ICAO", f[0], coordinate(f[2]), coordinate(f[3])) if kind[of] == "ICAO" else ("SHIP", f[0], 0.0, 0.0)
                lists[of].append((len(lists[of]) + 1, *station))
        return lists

    def rule_files(self):
        """file -> valid rules in order, as dicts of the fields that are set."""
        files, headers, names = defaultdict(list), {}, defaultdict(set)
        age = lambda text: int(re.fullmatch(r"([+-]?\d+)([smhd]?)", text)[1]) * {"": 1, "s": 1, "m": 60, "h": 3600, "d": 86400}[text[-1] if text[-1].isalpha() else ""]
        parse = defaultdict(lambda: str, rule_order=int, parameter_id=int, level_type=int, data_version=int, level_from=float, level_to=float, valid_from_delta=age, valid_to_delta=age)
        for row in sorted(self.rows("parameter_rule_line"), key=lambda r: r["line_id"]):
            of, cells = row["rule_file_id"], row["line"].split(";")
            if of not in headers:
                headers[of] = cells
            elif row["line"].strip():
                fields = {name: text for name, text in zip(headers[of], cells) if text.strip()}
                repeated = fields.get("name") in names[of]
                names[of].add(fields.get("name"))
                try:
                    rule = {name: parse[name](text) for name, text in fields.items()}
                except (ValueError, TypeError):
                    continue
                if {"name", "rule_order", "parameter_id"} <= rule.keys() and not repeated:
                    if rule.get("statistics_type", "").lower() == "rdkinst":
                        rule["statistics_type"] = "Instantaneous"
                    files[of].append(rule)
        return {of: sorted(rules, key=lambda r: r["rule_order"]) for of, rules in files.items()}


def matches(rule, value):
    return all(value[name] == wanted for name, wanted in rule.items() if name not in ("rule_order", "name"))


def shown(value):
    if value["value"] is None:
        return None
    return {"kelvin": value["value"] - 273.15, "pascal": value["value"] / 100}.get(value["unit"], value["value"])


@pytest.fixture(scope="module")
def store(odd_dir):
    return Store(odd_dir)


def test_plot_lines(spark, odd_dir, store):
    want, lists, files = [], store.lists(), store.rule_files()
    for request in store.rows("plot_request"):
        t, rules = request["obs_time"].replace(tzinfo=None), files.get(request["rule_file_id"], [])
        for station, kind, key, lat, lon in lists.get(request["list_id"], []):
            found = [v for v in store.found(kind, key, t) if v["parameter_id"] in {r["parameter_id"] for r in rules}]
            cells = defaultdict(list)
            for v in found:
                first = next((i for i, r in enumerate(rules) if matches(r, v)), None)
                if v["value"] is not None:
                    cells[first].append(v)
            best = [max(cells[i], key=lambda v: (v["data_version"], v["valid_to"], v["id"], v["value"]), default=None) for i in range(len(rules))]
            at = min((v["valid_to"] for v in found), default=t)
            if kind == "SHIP" and found:
                first = min(found, key=lambda v: nulls_first((v["data_version"], v["valid_to"], v["id"], v["value"], v["lat"], v["lon"])))
                lat, lon = first["lat"], first["lon"]
            place = ["%f" % np.float32(x or 0.0) for x in (lat, lon)]
            line = "|".join([key, f"{at:%Y-%m-%d|%H:%M:%S}", *place, *("-32767.0" if v is None else "%.1f" % shown(v) for v in best)])
            want.append((request["request_id"], station, kind, key, bool(found), line))
    assert len(want) > 200 and any(row[4] for row in want)
    assert sorted(map(tuple, answered_plots(spark, odd_dir).collect())) == sorted(want)


def shuffled_rows(node):
    """Rows that all exchanges below a node of an executed plan have written."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(node.executedPlan())
    if "QueryStage" in node.nodeName():
        return shuffled_rows(node.plan())
    written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_plot_lines_send_fewer_rows_than_they_return(spark):
    """Many requests for one long list: the list, the rules and the requests are made up for the test."""
    lines = [(n, 1, f"1;{n};FIELD {n};60.0;10.0;5") for n in range(1, 101)]
    rules = [(1, 1, "rule_order;name;parameter_id"), (2, 1, "1;temperature;1")]
    requests = [(n, 1, 1, T12 + n % 6 * HOUR) for n in range(200)]
    tables = {"station_list_line": lines, "parameter_rule_line": rules, "plot_request": requests}
    files = UserFiles(**{name: spark.createDataFrame(rows, USER_SCHEMAS[name]) for name, rows in tables.items()})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        answers = plot_lines(tiny_sources(spark), files)
        rows = answers.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(rows) == 100 * 200 and {row.station_key for row in rows if row.has_data} == {"1001"}
    assert shuffled_rows(answers._jdf.queryExecution().executedPlan()) < len(rows) / 4


def test_requested_profiles(spark, odd_dir, store):
    want, lists, files = {}, store.lists(), store.rule_files()
    for request in store.rows("plot_request"):
        t, rules = request["obs_time"].replace(tzinfo=None), files.get(request["rule_file_id"], [])
        for station, kind, key, *_ in lists.get(request["list_id"], []):
            found = [v for v in store.found(kind, key, t, sounding=True) if v["parameter_id"] in {r["parameter_id"] for r in rules}] if kind == "WMO" else []
            levels = [(r["rule_order"], r["name"], v["level_from"], shown(v), v["valid_to"], v["lat"], v["lon"]) for v in found for r in rules if matches(r, v)]
            levels.sort(key=lambda x: nulls_first((x[0], x[2], x[4], x[3], x[5], x[6])))
            want[request["request_id"], station] = (kind, key, bool(found), levels)
    got = {(r.request_id, r.station_id): (r.station_type, r.station_key, r.has_data, [tuple(x) for x in r.levels]) for r in answered_soundings(spark, odd_dir).collect()}
    assert got == want and any(levels for *_, levels in want.values())


def test_station_list_report(spark, odd_dir, store):
    latest = {t: {s: max(v["time_tick"] for v in rows) for s, rows in values.items()} for t, values in store.values.items()}
    want = []
    for of, stations in store.lists().items():
        same = Counter(s[1:3] for s in stations)
        for station, kind, key, *_ in stations:
            table = "ship" if kind == "SHIP" else "stationary"
            providers = store.providers(kind, key, NOW)
            ticks = [latest[table][s] for p in providers for s in store.at_provider[table, p] if s in latest[table]]
            known = key in {"WMO": store.land, "ICAO": store.airports, "SHIP": store.ships}[kind]
            want.append((of, station, kind, key, known, len(providers), max(ticks, default=None), same[kind, key]))
    assert sorted(map(tuple, station_list_report(spark, odd_dir).collect())) == sorted(want)


def test_rule_file_report(spark, odd_dir, store):
    want = Counter()
    kinds = Counter()
    for table, by_series in store.values.items():
        for series, rows in by_series.items():
            s = store.series.get(series)
            if s is None or s["platform"] != table:
                continue
            for v in rows:
                since = v["time_tick"] - seconds(v["offset_from_time_tick_s"] if table == "ship" else 0)
                kinds[tuple((k, x) for k, x in store.value(s, v, since).items() if k not in ("value", "valid_to", "id", "lat", "lon"))] += 1
    files = store.rule_files()
    for kind, n in kinds.items():
        for of, rules in files.items():
            for place, rule in enumerate(r for r in rules if matches(r, dict(kind))):
                want[of, rule["name"], "all"] += n
                want[of, rule["name"], "first"] += n * (place == 0)
    got = sorted(map(tuple, rule_file_report(spark, odd_dir).collect()))
    assert got == sorted((of, r["rule_order"], r["name"], want[of, r["name"], "all"], want[of, r["name"], "first"]) for of, rules in files.items() for r in rules)


def test_corrections(spark, odd_dir, store):
    rules = [("temperature", 1, 1006, 2.0, "Instantaneous"), ("pressure", 8, 1104, 0.0, "Instantaneous"), ("wind_speed", 4, 1006, 10.0, "Mean")]
    got = rows_of(snapshot_corrections(spark, odd_dir))
    hours = [dt.datetime(2025, 1, 1) + n * HOUR for n in range(90 * 24)]
    # Every station at the hours around a correction of one of its values; elsewhere both forms are the same.
    want = []
    keys = {"WMO": store.land, "ICAO": store.airports, "SHIP": store.ships}
    changed = defaultdict(set)
    for table in ("stationary", "ship"):
        for series, rows in store.values[table].items():
            changed[table, series] = {v["time_tick"] for v in rows if v["value_version_number"] > 0}
    for kind, everyone in keys.items():
        table = "ship" if kind == "SHIP" else "stationary"
        for key in everyone:
            providers = everyone[key] if kind == "SHIP" else {r["position_id"] for r in everyone[key]}
            ticks = set().union(*(changed[table, s] for p in providers for s in store.at_provider[table, p]))
            times = {t - HOUR + m * seconds(60) for t in ticks for m in (20, 50)} if kind == "ICAO" else ticks & set(hours)
            for t in times:
                found = list(store.found(kind, key, t))
                for name, parameter, level_type, level, stat in rules:
                    cell = [v for v in found if (v["parameter_id"], v["level_type"], v["level_from"], v["level_to"], v["statistics_type"]) == (parameter, level_type, level, level, stat) and v["value"] is not None]
                    order = lambda v: (v["data_version"], v["valid_to"], v["id"], v["value"])
                    now, then = max(cell, key=order, default=None), max((v for v in cell if v["data_version"] == 0), key=order, default=None)
                    if (now and now["value"]) != (then and then["value"]):
                        want.append((kind, key, t, name, then and round(shown(then), 9), now and round(shown(now), 9)))
    assert len(want) > 100
    assert sorted(map(str, got)) == sorted(map(str, want))
