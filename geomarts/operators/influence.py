"""How much of a network leads to each of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links of one source that a task handles at once; sources with more are dealt to several tasks.
LINKS_PER_PART = 500_000


def influence(links: DataFrame, follow: float = 0.85, error: float = 0.0005, parts_of: int = LINKS_PER_PART) -> DataFrame:
    """Score the ends of distinct links (``src``, ``dst``): the chance to be there for someone who follows links at random.

    At each step they follow a link with probability ``follow``, and else, or where no
    link leads on, start anew anywhere. Scores sum to 1. Rounds go on until no score
    changes by more than ``error`` times what everyone gets from new starts, which keeps
    every score within ``error`` times its value of the exact one. Columns: user_id, score,
    writers (links to the user) and recipients (links from them).

    Users and scores are shuffled to the links, never broadcast: a broadcast in every round
    would send all scores through the driver as many times.
    """
    ends = links.select(F.col("dst").alias("user_id"), F.lit(1).alias("writers"), F.lit(0).alias("recipients")).unionByName(
        links.select(F.col("src").alias("user_id"), F.lit(0).alias("writers"), F.lit(1).alias("recipients"))
    )
    users = ends.groupBy("user_id").agg(F.sum("writers").alias("writers"), F.sum("recipients").alias("recipients")).checkpoint()
    total = users.count()
    if not total:
        return users.select("user_id", F.lit(0.0).alias("score"), "writers", "recipients")
    parts = F.ceil(F.col("recipients") / parts_of)
    dealt = (
        links.join(users.where("recipients > 0").select(F.col("user_id").alias("src"), parts.alias("parts")).hint("shuffle_hash"), "src")
        .select("src", F.pmod(F.xxhash64("dst"), "parts").alias("part"), "dst").repartition("src", "part").checkpoint()
    )
    scores = users.withColumn("score", F.lit(1.0 / total))
    loose = users.where("recipients = 0").count() / total  # the score of those from whom no link leads on
    base, change = (1 - follow) / total, float("inf")
    while change > error * base:
        passed = scores.where("recipients > 0").select(
            F.col("user_id").alias("src"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), (F.col("score") / F.col("recipients")).alias("share")
        )
        received = dealt.join(passed.hint("shuffle_hash"), ["src", "part"]).groupBy(F.col("dst").alias("user_id")).agg(F.sum("share").alias("received"))
        score = F.lit(base + follow * loose / total) + F.lit(follow) * F.coalesce("received", F.lit(0.0))
        after = scores.withColumnRenamed("score", "before").join(received.hint("shuffle_hash"), "user_id", "left").select("user_id", "writers", "recipients", "before", score.alias("score")).checkpoint()
        found = after.agg(F.max(F.abs(F.col("score") - F.col("before"))).alias("change"), F.sum(F.when(F.col("recipients") == 0, F.col("score"))).alias("loose")).first()
        scores, change, loose = after.drop("before"), found["change"], found["loose"] or 0.0
    return scores.select("user_id", "score", "writers", "recipients")
