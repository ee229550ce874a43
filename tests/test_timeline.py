"""Runs of days, home city, routes, and the chunked predecessor against a plain window."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geomarts.operators import timeline

D0 = dt.date(2022, 5, 1)


def _msgs(spark, rows):
    return spark.createDataFrame(
        rows,
        "message_id long, user_id long, message_ts timestamp_ntz, event_lat double, event_lon double, date date, city string, timezone string",
    )


def _day_rows(user, city, days, start_id):
    return [
        (start_id + i, user, dt.datetime.combine(D0 + dt.timedelta(days=k), dt.time(12)), 0.0, 0.0, D0 + dt.timedelta(days=k), city, "UTC")
        for i, k in enumerate(days)
    ]


def test_home_needs_n_consecutive_days(spark):
    rows = _day_rows(1, "A", range(0, 2), 0)  # 2 days: too short for N = 3
    rows += _day_rows(2, "A", range(0, 3), 100)  # exactly 3 days
    rows += _day_rows(3, "A", [0, 1, 3], 200)  # 3 days with a gap
    rows += _day_rows(4, "A", range(0, 10), 300) + _day_rows(4, "B", range(20, 23), 400)  # later, shorter run wins
    rows += _day_rows(5, "A", range(0, 3), 500) + _day_rows(5, "B", [1], 600)  # a same-day trip does not break it
    homes = {r.user_id: (r.home_city, r.home_days) for r in timeline.home_city(timeline.city_runs(timeline.user_city_days(_msgs(spark, rows))), 3).collect()}
    assert homes == {2: ("A", 3), 4: ("B", 3), 5: ("A", 3)}


def test_runs_never_touch(spark):
    rows = _day_rows(1, "A", [0, 1, 2, 5, 6, 9], 0)
    runs = sorted((r.first_day, r.last_day, r.days) for r in timeline.city_runs(timeline.user_city_days(_msgs(spark, rows))).collect())
    assert [x[2] for x in runs] == [3, 2, 1]
    assert all((b[0] - a[1]).days > 1 for a, b in zip(runs, runs[1:]))


def test_chunked_previous_equals_plain_lag(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        user = rnd.choice([1, 1, 1, 2, 3])  # user 1 is hot
        day = D0 + dt.timedelta(days=rnd.randint(0, 3))
        ts = None if rnd.random() < 0.05 else dt.datetime.combine(day, dt.time(rnd.randint(0, 23), rnd.randint(0, 2)))
        mid = None if rnd.random() < 0.05 else i
        rows.append((mid, user, ts, float(i), 0.0, day, rnd.choice("ABC"), "UTC"))
    df = _msgs(spark, rows)
    got = timeline.with_previous_city(df).select("message_id", "event_lat", "prev_city")
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in timeline.TIMELINE_ORDER])
    want = df.select("message_id", "event_lat", F.lag("city").over(w).alias("prev_city"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_route_has_no_adjacent_repeats(spark):
    rows = _day_rows(1, "A", [0, 1], 0) + _day_rows(1, "B", [2], 10) + _day_rows(1, "A", [3, 4], 20)
    r = timeline.travel_history(_msgs(spark, rows)).first()
    assert r.travel_array == ["A", "B", "A"] and r.travel_count == 3
