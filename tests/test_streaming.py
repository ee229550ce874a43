"""Streams stopped part-way and restarted from their checkpoint give the batch answer."""

import datetime
import os

from pyspark.sql import functions as F

import compare
from geomarts.operators import social
from geomarts.plans import locations, tables
from geomarts.sources.events import EVENTS_SCHEMA
from geomarts.streaming import jobs


def _land(spark, data_root, folder, parts=4):
    ev = spark.read.parquet(os.path.join(data_root, "odd", "geo_events.parquet"))
    # Later days first, so rows arrive out of order.
    slices = ev.withColumn("part", F.pmod(F.xxhash64("event", "date"), F.lit(parts)))
    for p in range(parts):
        slices.where(F.col("part") == p).drop("part").write.parquet(f"{folder}/part{p}")
    return ev


def test_user_last_city_stream_restarts(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    _land(spark, data_root, f"{scratch}/all")
    src, table, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck"
    cities = tables.cities(spark, d)
    os.makedirs(src)
    os.rename(f"{scratch}/all/part0", f"{src}/part0")
    jobs.run_user_last_city(spark, src + "/*", cities, table, ck, max_files=1)
    for p in (1, 2, 3):
        os.rename(f"{scratch}/all/part{p}", f"{src}/part{p}")
    got = jobs.run_user_last_city(spark, src + "/*", cities, table, ck, max_files=1)
    want = locations.user_last_city(spark, d)
    compare.assert_same_rows(compare.rows_of_spark(got, want.columns), compare.rows_of_spark(want, want.columns))


def test_counting_streams_do_not_double_count(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    ev = _land(spark, data_root, f"{scratch}/in")
    src = f"{scratch}/in/*"
    first = jobs.run_daily_kind_counts(spark, src, f"{scratch}/t1", f"{scratch}/c1", max_files=1)
    again = jobs.run_daily_kind_counts(spark, src, f"{scratch}/t1", f"{scratch}/c1", max_files=1)
    want = ev.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_position")
    )
    for got in (first, again):
        compare.assert_same_rows(compare.rows_of_spark(got, want.columns), compare.rows_of_spark(want, want.columns))
    edges = jobs.run_contact_edges(spark, src, f"{scratch}/t2", f"{scratch}/c2", max_files=1)
    batch = social.contact_pairs(tables.events(spark, d)).select("user_left", "user_right", "first_date")
    compare.assert_same_rows(compare.rows_of_spark(edges, batch.columns), compare.rows_of_spark(batch, batch.columns))
    written = spark.read.parquet(f"{scratch}/t2")  # a pair again only when its first day falls
    assert written.count() == written.select(*batch.columns).distinct().count()


def test_located_messages_stream_writes_each_id_once(spark, data_root, scratch):
    d = os.path.join(data_root, "odd")
    _land(spark, data_root, f"{scratch}/in")
    got = jobs.run_located_messages(spark, f"{scratch}/in/*", tables.cities(spark, d), f"{scratch}/t", f"{scratch}/c", max_files=1)
    ids = got.where("message_id IS NOT NULL")
    assert ids.count() == ids.select("message_id").distinct().count()
    batch = locations.events_closest_city(spark, d)
    assert got.count() == batch.count()


def test_state_has_no_more_partitions_than_cores(spark, scratch):
    row = (None, "message", None, None, datetime.date(2022, 5, 1))
    spark.createDataFrame([row], EVENTS_SCHEMA).write.parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = max(8, spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 5))
    try:
        assert jobs.run_daily_kind_counts(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c").count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(f"{scratch}/c/state/0") if p.isdigit()]) == most
