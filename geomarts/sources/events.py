"""The geotagged event log: schema, batch and stream readers, and the event layer sink.

The log is Parquet, one row per delivered event, with the payload of every
event kind in one ``event`` struct and a ``date`` delivery day (a partition
column when the log is laid out in ``date=YYYY-MM-DD`` directories). A date
range is a plain predicate, so Spark prunes partitions or, for a single file,
skips row groups by their statistics.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_channel_to", T.LongType()),
        T.StructField("message_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("reaction_from", T.StringType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("subscription_user", T.StringType()),
        T.StructField("datetime", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event", PAYLOAD_SCHEMA),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"
EVENT_KINDS = (MESSAGE, REACTION, SUBSCRIPTION)


def _date(d) -> Column:
    if isinstance(d, Column):
        return d.cast("date")
    if isinstance(d, (_dt.date, _dt.datetime)):
        d = d.isoformat()[:10]
    return F.lit(d).cast("date")


def in_date_range(events: DataFrame, start=None, end=None, date_col: str = "date") -> DataFrame:
    """Rows whose delivery day lies in ``[start, end]``; ``None`` leaves a side open."""
    cond = None
    if start is not None:
        cond = F.col(date_col) >= _date(start)
    if end is not None:
        c2 = F.col(date_col) <= _date(end)
        cond = c2 if cond is None else cond & c2
    return events if cond is None else events.where(cond)


def conform_events(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Give the log the declared types, leaving a matching schema untouched.

    Columns other than those declared leave, but for ``extra``. Payload fields missing from the files become NULL; text fields that hold
    numbers in some deliveries are read with ``try_cast`` so a bad value
    becomes NULL instead of failing the job.
    """
    if df.schema == EVENTS_SCHEMA:
        return df
    present = {f.name: f.dataType for f in df.schema["event"].dataType.fields} if "event" in df.columns else {}
    fields = []
    for f in PAYLOAD_SCHEMA.fields:
        if f.name not in present:
            fields.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif present[f.name] == f.dataType:
            fields.append(F.col(f"event.{f.name}").alias(f.name))
        else:
            fields.append(F.col(f"event.{f.name}").try_cast(f.dataType).alias(f.name))
    cols = [F.struct(*fields).alias("event")]
    for f in EVENTS_SCHEMA.fields[1:]:
        cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *(extra or []))


def read_events(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Scan the event log for an inclusive range of delivery days."""
    return in_date_range(conform_events(spark.read.parquet(path)), start, end)


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files landing in ``path``.

    ``path`` is a directory (or glob) that new files are added to; each
    micro-batch picks up files not seen before, tracked in the checkpoint.
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_event_layer(events: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Load the working event layer, the log's columns and ``extra`` ones, partitioned by day.

    Only the days present in ``events`` are replaced (dynamic partition
    overwrite), so rewriting one day leaves the others untouched. Rows are
    dealt by day, and a day too large for one task is split.
    """
    (
        conform_events(events, extra)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
