"""Readers, sinks, the daily refresh, graph components and the shape of physical plans."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from geomarts.functions.text import parse_decimal_comma
from geomarts.operators.graph import connected_components
from geomarts.plans import marts, refresh, social, tables, timelines
from geomarts.sources.events import read_events, write_event_layer
from geomarts.sources.zones import read_cities


def test_date_range_prunes_partitions_and_is_inclusive(spark, data_root, scratch):
    ev = tables.events(spark, os.path.join(data_root, "sf0.001"))
    write_event_layer(ev, f"{scratch}/layer")
    got = read_events(spark, f"{scratch}/layer", "2022-06-01", "2022-06-21")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    days = {r.date for r in got.select("date").distinct().collect()}
    assert min(days) == dt.date(2022, 6, 1) and max(days) == dt.date(2022, 6, 21)


def test_event_layer_rewrites_only_its_days(spark, data_root, scratch):
    ev = tables.events(spark, os.path.join(data_root, "sf0.001"))
    write_event_layer(ev, f"{scratch}/layer")
    before = read_events(spark, f"{scratch}/layer").where("date <> '2022-05-01'").count()
    write_event_layer(ev.where("date = '2022-05-01'").limit(1), f"{scratch}/layer")
    after = read_events(spark, f"{scratch}/layer")
    assert after.where("date <> '2022-05-01'").count() == before
    assert after.where("date = '2022-05-01'").count() == 1


def test_csv_dictionary_and_decimal_commas(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w") as f:
        f.write("city,city_lat,city_lon,timezone\nSydney,-33.865,151.209,Australia/Sydney\nJunk,n/a,1,UTC\n")
    rows = {r.city: r.city_lat for r in read_cities(spark, path).collect()}
    assert rows == {"Sydney": -33.865, "Junk": None}
    vals = spark.createDataFrame([("-33,865",), (" -33.865 ",), ("junk",), ("",), (None,)], "t string")
    assert [r.v for r in vals.select(parse_decimal_comma("t").alias("v")).collect()] == [-33.865, -33.865, None, None, None]


def test_components_equal_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(260)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.user_id: r.component_id for r in connected_components(df).collect()}
    assert got == want


def test_refresh_is_rerunnable_and_empty_ranges_keep_schemas(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    ev, cities = tables.events(spark, d), tables.cities(spark, d)
    first = refresh.build_marts(ev, cities, f"{scratch}/marts", as_of=dt.datetime(2022, 7, 1)).collect()
    second = refresh.build_marts(ev, cities, f"{scratch}/marts", as_of=dt.datetime(2022, 7, 1)).collect()
    assert first == second
    assert dict(first)["user_activity"] == timelines.user_activity_mart(spark, d).count() > 0
    empty = refresh.build_marts(ev, cities, f"{scratch}/empty", start="2030-01-01", end="2030-01-02").collect()
    assert all(r.rows == 0 for r in empty)
    assert "travel_array" in spark.read.parquet(f"{scratch}/empty/user_activity").columns


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    recs = _plan(social.friend_recommend_mart(spark, d, as_of=dt.datetime(2022, 7, 1)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in recs
    # The mart starts from a checkpoint; this is what it holds.
    mart = _plan(marts.sender_messages(tables.events(spark, d), tables.cities(spark, d)))
    assert "BatchEvalPython" not in mart and "CartesianProduct" not in mart
    assert "ReadSchema: struct<event:struct<message_id:bigint,message_from:bigint,message_ts:timestamp_ntz>" in mart
