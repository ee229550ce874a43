"""Results stay the same when one key holds most rows, and its rows go through several tasks."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomarts.functions.ordering import asc, desc_long, sort_key
from geomarts.operators import social, spatial
from geomarts.operators.lookup import look_up
from geomarts.operators.sightings import last_seen
from geomarts.plans import tables

START = dt.datetime(2022, 5, 1)


@pytest.fixture()
def parts(spark):
    """Keep small shuffle partitions apart and don't broadcast, so that tasks can be told apart."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda df: df.select(F.spark_partition_id()).distinct().count()
    for name in settings:
        spark.conf.unset(name)


def test_last_seen_equals_brute_force(spark, parts):
    rnd = random.Random(1)
    user = lambda: rnd.choice([1, 1, 1, 1, 2, 3, None])  # user 1 has most rows
    moment = lambda: rnd.choice([None, *(START + dt.timedelta(seconds=rnd.randrange(0, 7200, 5)) for _ in range(20))])
    seen = [(user(), moment(), rnd.choice([None, rnd.randrange(50)]), rnd.choice("abc")) for _ in range(700)]
    rows = [(i, user(), moment(), "x") for i in range(1500)]
    want = {}
    for i, who, at, _ in rows:
        known = [(s[1], s[2] if s[2] is not None else -1, -ord(s[3])) for s in seen if who is not None and at and s[0] == who and s[1] and s[1] <= at]
        best = max(known, default=None)
        want[i] = (chr(-best[2]), best[0]) if best else (None, None)
    sightings = spark.createDataFrame(seen, "who long, seen_at timestamp_ntz, id long, city string")
    found = last_seen(
        spark.createDataFrame(rows, "i long, who long, at timestamp_ntz, city string"), sightings, "who", "at", "seen_at",
        sort_key(desc_long("id"), asc("city")), ["city", "seen_at"],
    )
    assert {r.i: (r.city, r.seen_at) for r in found.collect()} == want
    assert parts(found.where("who = 1")) > 3


def test_look_up_deals_hot_and_missing_keys(spark, parts):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 < 2, F.lit(7)).when(F.col("id") % 4 == 2, F.col("id")).alias("k"))
    table = spark.createDataFrame([(7, "seven"), (10, "ten"), (8, "eight")], "t long, name string")
    found = look_up(rows, table, "k", "t", ["id"], hot_rows=100)
    assert Counter(r.name for r in found.collect()) == {"seven": 2000, "ten": 1, None: 1999}
    assert parts(found.where("k = 7")) > 3 and parts(found.where("k IS NULL")) > 3


def test_crowded_cells_are_split_on_both_sides(spark):
    rnd = random.Random(2)
    points = [(i, rnd.gauss(-33.86, 0.004 if i % 3 else 0.2), rnd.gauss(151.2, 0.004 if i % 3 else 0.2), str(i)) for i in range(700)]
    table = spark.createDataFrame(points, "user_id long, lat double, lon double, name string")
    whole = {(r.user_left, r.user_right): r for r in spatial.pairs_within_radius(table, 1.0, carry=["name"], hot_cell_points=10**9).collect()}
    split = spatial.pairs_within_radius(table, 1.0, carry=["name"], hot_cell_points=20).collect()
    assert len(split) == len(whole) > 1000 and all(whole[r.user_left, r.user_right] == r for r in split)
    assert all(r.l_name == str(r.user_left) and r.r_name == str(r.user_right) and r.user_left < r.user_right for r in split)


def test_an_account_that_messages_everyone_counts(spark):
    rnd = random.Random(3)
    pairs = {(0, i) for i in range(1, 400)} | {tuple(sorted(rnd.sample(range(1, 400), 2))) for _ in range(900)}
    members = [(rnd.randrange(30), rnd.randrange(400)) for _ in range(900)] + [(c, 0) for c in range(5)]
    joined, contacts = defaultdict(set), defaultdict(set)
    for channel, user in members:
        joined[user].add(channel)
    for a, b in pairs:
        contacts[a].add(b)
        contacts[b].add(a)
    want = set()
    for user, known in contacts.items():
        count = Counter(c for other in known for c in joined[other] if c not in joined[user])
        want |= {(user, i + 1, c, n) for i, (c, n) in enumerate(sorted(count.items(), key=lambda x: (-x[1], x[0]))[:10])}
    found = social.channels_of_contacts(
        spark.createDataFrame(members, "channel_id long, user_id long"), spark.createDataFrame(list(pairs), "user_left long, user_right long"), 10, hot_contacts=30
    )
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("spread", [1, 10**15])
def test_first_members_are_exact(spark, spread):
    rnd = random.Random(4)
    members = sorted({(int(rnd.gauss(0, 40)) * spread, rnd.randrange(50)) for _ in range(1500)})
    table = spark.createDataFrame(members, "channel_id long, user_id long")
    for n in (0, 1, 700, len(members) - 1, len(members), 10**9):
        assert sorted(map(tuple, social.first_members(table, n).collect())) == members[:n]
    assert social.first_members(table.where("false"), 5).count() == 0


def test_time_zones_of_many_edges_equal_those_of_few(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    events, shapes = tables.events(spark, d).select("lat", "lon", "date"), tables.tz_shapes(spark, d)
    few = spatial.assign_timezone(events, shapes).groupBy("lat", "lon", "timezone").count().collect()
    monkeypatch.setattr(spatial, "MOST_EDGES", 0)
    many = spatial.assign_timezone(events, shapes).groupBy("lat", "lon", "timezone").count().collect()
    assert sorted(map(repr, few)) == sorted(map(repr, many)) and len({r.timezone for r in few}) > 2
