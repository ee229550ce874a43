"""The daily event layer, the town file and the marts' output folders."""

import os

import pytest

from geomarts.plans import layer, locations, social, tables, timelines
from geomarts.sources.events import read_events
from geomarts.sources.zones import read_cities, write_text_table

# Made up for the test: names that a text table could spoil.
NAMES = ["Plain", " outer space ", "semi;colon", "com,ma", 'say "hi"', '"', "back\\slash\\", "two\nlines", "car\rriage", "end\r\n", "\ttab", "O’Brien Größe", "#7", "'", None, ""]


def rows(df):
    return sorted(map(repr, df.collect()))


def test_days_one_by_one_or_all_at_once_leave_the_same_layer(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    days = sorted(r.date for r in tables.events(spark, d).select("date").distinct().collect())[:4]
    whole = rows(layer.event_layer_load(spark, d, days[0], days[-1], f"{scratch}/whole"))
    for day in [*days, days[1]]:  # one day twice
        steps = layer.event_layer_load(spark, d, day, day, f"{scratch}/steps")
    assert rows(steps) == whole and whole
    raw, kept = (read_events(spark, p, days[0], days[-1]) for p in (tables.table_path(d, "geo_events"), f"{scratch}/steps"))
    assert rows(raw.distinct()) == rows(kept)  # the marts read the layer like the raw log
    assert layer.event_layer_load(spark, d, "2030-01-01", "2030-01-02", f"{scratch}/none").count() == 0


def test_town_names_come_back_character_for_character(spark, data_root, scratch):
    towns = [(n, lat, lng) for n, (lat, lng) in zip(NAMES, [("\t-33,5 ", "151.25"), ("1e1", "5"), ("1,2,3", " "), ("+4", " 5,")] * 4)]
    write_text_table(spark.createDataFrame(towns, "city string, lat string, lng string"), f"{scratch}/towns.csv", sep=";")
    shapes = tables.tz_shapes(spark, os.path.join(data_root, "sf0.001"))
    for _ in range(2):  # a rerun replaces the file
        got = locations.town_file_to_dictionary(spark, f"{scratch}/towns.csv", shapes, f"{scratch}/dictionary.csv")
    numbers = [(-33.5, 151.25), (None, 5.0), (None, None), (4.0, 5.0)] * 4
    assert rows(got.select("city", "city_lat", "city_lon")) == sorted(f"Row(city={n or None!r}, city_lat={a}, city_lon={b})" for n, (a, b) in zip(NAMES, numbers))
    assert {r.city for r in read_cities(spark, f"{scratch}/dictionary.csv").collect()} >= {n for n in NAMES if n}


@pytest.mark.parametrize("job, names", [
    (timelines.user_activity_mart, ["events_closest_city", "user_last_city", "user_activity"]),
    (social.friend_recommend_mart, ["friend_recommend"]),
])
def test_marts_replace_their_datasets(spark, data_root, scratch, job, names):
    d = os.path.join(data_root, "sf0.001")
    fixed = {"as_of": "2022-07-01 00:00:00"} if job is social.friend_recommend_mart else {}
    want = rows(job(spark, d, start="2022-04-01", end="2022-06-21", **fixed))
    for _ in range(2):
        assert rows(job(spark, d, start="2022-04-01", end="2022-06-21", out=scratch, **fixed)) == want
    assert sorted(os.listdir(scratch)) == sorted(names)
    job(spark, d, start="2030-01-01", end="2030-01-02", out=scratch)
    for name in names:
        empty = spark.read.parquet(f"{scratch}/{name}")
        assert empty.count() == 0 and empty.columns
