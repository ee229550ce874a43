"""Coordinate text, sketches of few senders, rows that differ in NULL tags, and one current city everywhere."""

import os

from pyspark.sql import functions as F

from geomarts.functions.text import parse_decimal_comma
from geomarts.operators.quality import _fingerprint
from geomarts.plans import refresh, timelines


def test_only_plain_numbers_are_coordinates(spark):
    texts = {"-33,865": -33.865, " 12.5 ": 12.5, "1e1": 10.0, "12f": None, "33,5d": None, "0x1p3": None, "NaN": None, "-": None, "": None, "1,2,3": None, "1e999": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_decimal_comma("t").alias("v"))
    assert {r.t: r.v for r in df.collect()} == texts


def test_few_senders_are_counted_exactly(spark):
    ids = spark.range(20_000 * 9).select((F.col("id") % 20_000).alias("g"), F.xxhash64("id").alias("user_id"))
    counts = ids.groupBy("g").agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 12)).alias("n"))
    assert counts.where("n <> 9").count() == 0


def test_missing_tags_differ_from_no_tags(spark):
    df = spark.createDataFrame([([],), ([None],), (None,)], "tags array<string>")
    assert df.select(*_fingerprint(["tags"])).distinct().count() == 3


def test_current_city_ends_the_route(spark, data_root):
    mart = timelines.user_activity_mart(spark, os.path.join(data_root, "odd"))
    assert mart.where("NOT (element_at(travel_array, -1) <=> act_city)").count() == 0


def test_refresh_replaces_the_datasets_of_its_folder(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    runs = [{r.mart: r.rows for r in refresh.refresh_marts(spark, folder, out=scratch).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and set(os.listdir(scratch)) == set(refresh.DATASETS)
