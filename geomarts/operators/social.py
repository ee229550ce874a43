"""The social graph: channel memberships, contacts and friend recommendations.

Memberships and contacts are edge tables built by aggregates that combine
rows before the shuffle. Recommendations start from the pairs of users who
are close to each other (a grid join whose work follows the number of close
pairs) and only then test shared channels and contacts with equi-joins, so a
channel with millions of members never has its member pairs enumerated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.ids import parse_bigint
from geomarts.functions.time import as_of_literal, local_time
from geomarts.operators.messages import located_messages
from geomarts.operators.spatial import pairs_within_radius
from geomarts.sources.events import MESSAGE, SUBSCRIPTION, in_date_range

# Pairs of channel members that a task builds and counts at once.
PAIRS_PER_TASK = 2_000_000

# Parts into which a range of channels is cut when the one at a given place is sought.
RANGES = 4096

# A user with more contacts than this has them dealt to several tasks.
HOT_CONTACTS = 20_000


def membership_rows(events: DataFrame) -> DataFrame:
    """Subscription rows as (channel_id, user_id, date), both ids present."""
    return (
        events.where(F.col("event_type") == SUBSCRIPTION)
        .select(
            F.col("event.subscription_channel").alias("channel_id"),
            parse_bigint(F.col("event.user")).alias("user_id"),
            "date",
        )
        .where(F.col("channel_id").isNotNull() & F.col("user_id").isNotNull())
    )


def channel_memberships(events: DataFrame) -> DataFrame:
    """Distinct memberships with the first subscription day and the row count."""
    return membership_rows(events).groupBy("channel_id", "user_id").agg(
        F.min("date").alias("first_date"), F.count(F.lit(1)).alias("subscriptions")
    )


def channel_sizes(members: DataFrame) -> DataFrame:
    """Members per channel and the unordered member pairs they imply."""
    return (
        members.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("members"))
        .withColumn("member_pairs", (F.col("members") * (F.col("members") - 1) / 2).cast("long"))
    )


def co_member_pairs(members: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every pair of users sharing a channel, with the number of channels shared.

    The output is quadratic in channel size by definition, so the pairs themselves are
    never shuffled. Users are dealt to blocks by a hash, and each pair of blocks gets all
    memberships of its users: a task builds and counts the pairs between two blocks, about
    ``pairs_per_task`` of them, whichever channels they share.
    """
    m = members.select("channel_id", "user_id")
    size = F.col("count").cast("double")
    pairs = m.groupBy("channel_id").count().agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    blocks = max(1, round((2 * pairs / pairs_per_task) ** 0.5))
    block, other = F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = m.select("*", block.alias("block"), other.alias("other")).select(
        "channel_id", "user_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") <= F.col("other")).alias("first"), (F.col("block") >= F.col("other")).alias("second")
    )
    # The number of partitions is given, as the memberships' size says little about the work they make.
    dealt = met.repartition(blocks * (blocks + 1) // 2, "i", "j")
    return dealt.groupBy("i", "j").applyInArrow(_pairs_between_blocks, "user_left long, user_right long, shared_channels long")


def _pairs_between_blocks(members: pa.Table) -> pa.Table:
    """Count the channels shared by each user of the first block and each of the second; both may be the same block."""
    channel, user, first, second = (members[c].to_numpy() for c in ("channel_id", "user_id", "first", "second"))
    users, number = np.unique(user, return_inverse=True)
    order = np.argsort(channel[second], kind="stable")
    channels, others = channel[second][order], number[second][order]
    start, end = (np.searchsorted(channels, channel[first], side) for side in ("left", "right"))
    met = end - start  # members of the second block in the channel of each row of the first
    place = np.arange(met.sum()) - np.repeat(np.cumsum(met) - met, met)
    a, b = np.repeat(number[first], met), others[np.repeat(start, met) + place]
    if first.all() and second.all():
        a, b = a[a < b], b[a < b]
    # Users are numbered in the order of their ids, so each pair is one number.
    pair, shared = np.unique(np.minimum(a, b) * len(users) + np.maximum(a, b), return_counts=True)
    return pa.table({"user_left": users[pair // len(users)], "user_right": users[pair % len(users)], "shared_channels": shared})


def contact_rows(events: DataFrame) -> DataFrame:
    """Message rows with both ends present and different, as canonical pairs."""
    frm, to = F.col("event.message_from"), F.col("event.message_to")
    return events.where((F.col("event_type") == MESSAGE) & frm.isNotNull() & to.isNotNull() & (frm != to)).select(
        F.least(frm, to).alias("user_left"),
        F.greatest(frm, to).alias("user_right"),
        (frm < to).alias("left_sent"),
        "date",
    )


def contact_pairs(events: DataFrame) -> DataFrame:
    """Pairs who exchanged messages, with counts per direction and first/last day."""
    return contact_rows(events).groupBy("user_left", "user_right").agg(
        F.count_if("left_sent").alias("left_to_right"),
        F.count_if(~F.col("left_sent")).alias("right_to_left"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def reciprocal_contacts(pairs: DataFrame) -> DataFrame:
    """Pairs where each side messaged the other, with all messages between them."""
    return pairs.where((F.col("left_to_right") > 0) & (F.col("right_to_left") > 0)).select(
        "user_left", "user_right", (F.col("left_to_right") + F.col("right_to_left")).alias("messages")
    )


def contact_edges(events: DataFrame) -> DataFrame:
    """Distinct canonical contact pairs, either direction."""
    return contact_rows(events).select("user_left", "user_right").distinct()


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs that never exchanged a message (anti join on the canonical pair)."""
    return pairs.join(contacts.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")


def contact_lists(contacts: DataFrame, name: str) -> DataFrame:
    """Users' contacts as lists (``user_id`` and ``name``), each pair only at the end that has fewer contacts.

    Whoever is listed has at least as many contacts as the list's owner, so no list is
    longer than the root of twice the pairs, not even that of an account that writes to everyone.
    """
    ends = contacts.select(F.explode(F.array("user_left", "user_right")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    counted = contacts.join(ends.select(F.col("user_id").alias("user_left"), F.col("n").alias("l_n")), "user_left").join(
        ends.select(F.col("user_id").alias("user_right"), F.col("n").alias("r_n")), "user_right"
    )
    fewer = F.col("l_n") <= F.col("r_n")
    listed = counted.select(F.when(fewer, F.col("user_left")).otherwise(F.col("user_right")).alias("user_id"), F.when(fewer, F.col("user_right")).otherwise(F.col("user_left")).alias("contact"))
    return listed.groupBy("user_id").agg(F.array_sort(F.collect_list("contact")).alias(name))


def shared_channel_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """For candidate pairs, how many channels both users joined (pairs with none drop out).

    Each pair meets the left user's channels by an equi-join, and each
    (pair, channel) is kept if the right user is a member too; no channel's
    member pairs are ever listed.
    """
    m = members.select("channel_id", "user_id")
    via_left = pairs.select("user_left", "user_right").join(
        m.withColumnRenamed("user_id", "user_left"), "user_left"
    )
    both = via_left.join(m.withColumnRenamed("user_id", "user_right"), ["user_right", "channel_id"], "left_semi")
    return both.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("shared_channels"))


def nearby_pairs(latest: DataFrame, radius_km: float = 1.0, same_city: bool | None = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of users whose current positions are within ``radius_km``.

    ``latest`` is user_last_city. With ``same_city=True`` only pairs in the
    same current city are kept, ``False`` keeps only pairs in different
    cities, ``None`` keeps both and reports ``same_city``. Columns:
    user_left, user_right, distance_km, same_city, l_act_city, l_timezone, and
    ``l_<col>`` and ``r_<col>`` for each column in ``carry``.
    """
    pairs = pairs_within_radius(
        latest,
        radius_km,
        id_col="user_id",
        lat="user_lat",
        lon="user_lon",
        carry=["act_city", "timezone", *carry],
    )
    pairs = pairs.withColumn("same_city", F.coalesce(F.col("l_act_city") == F.col("r_act_city"), F.lit(False)))
    if same_city is True:
        pairs = pairs.where("same_city")
    elif same_city is False:
        pairs = pairs.where(~F.col("same_city"))
    return pairs


def recommend_friends(
    latest: DataFrame,
    members: DataFrame,
    contacts: DataFrame,
    radius_km: float = 1.0,
    as_of=None,
) -> DataFrame:
    """Friend recommendations: same city, within the radius, a shared channel, no contact.

    Columns: user_left, user_right, zone_id, shared_channels, local_time,
    processed_dttm. ``as_of`` (UTC) stamps the run; local_time is that
    instant on the city's wall clock.
    """
    near = nearby_pairs(latest, radius_km, same_city=True)
    fresh = exclude_contacts(near, contacts)
    shared = shared_channel_counts(fresh.select("user_left", "user_right"), members)
    run = as_of_literal(as_of)
    return fresh.join(shared, ["user_left", "user_right"]).select(
        "user_left",
        "user_right",
        F.col("l_act_city").alias("zone_id"),
        "shared_channels",
        local_time(run, F.col("l_timezone")).alias("local_time"),
        run.alias("processed_dttm"),
    )


def channels_of_contacts(members: DataFrame, contacts: DataFrame, k: int, hot_contacts: int = HOT_CONTACTS) -> DataFrame:
    """For each user the ``k`` channels they haven't joined that most of their contacts have.

    ``contacts`` holds each pair once, ``members`` may repeat. Ties go to the smaller
    channel. Columns: user_id, rank, channel_id, contacts.

    Each user meets the channels of each contact, and the counts are combined before
    they are shuffled. An account that messages nearly everyone is a contact of nearly
    all users: if it has more than ``hot_contacts`` of them, they are dealt to several
    tasks by a hash, and its channels go to each. The list of such accounts, which is
    broadcast, has at most 2 * pairs / hot_contacts rows. Of a user's candidates, every
    task passes on its best ``k`` only.
    """
    m = members.select("channel_id", "user_id").distinct()
    sides = F.explode(F.array(F.struct(F.col("user_left").alias("user_id"), F.col("user_right").alias("contact")), F.struct(F.col("user_right").alias("user_id"), F.col("user_left").alias("contact"))))
    links = contacts.select(sides.alias("link")).select("link.*")
    parts = F.ceil(F.count(F.lit(1)) / hot_contacts).cast("int")
    hot = links.groupBy("contact").agg(parts.alias("parts")).where("parts > 1")
    dealt = links.join(F.broadcast(hot), "contact", "left").select("contact", "user_id", F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    joined = (
        m.withColumnRenamed("user_id", "contact").join(F.broadcast(hot), "contact", "left")
        .select("contact", "channel_id", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    )
    counted = dealt.join(joined, ["contact", "part"]).groupBy("user_id", "channel_id").agg(F.count(F.lit(1)).alias("contacts"))
    best = Window.partitionBy("user_id").orderBy(F.desc("contacts"), "channel_id")
    return (
        counted.join(m, ["user_id", "channel_id"], "left_anti")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("user_id", "rank", "channel_id", "contacts")
    )


def accepted_pairs(events: DataFrame, latest: DataFrame, run_date, radius_km: float = 1.0) -> DataFrame:
    """Pairs that a recommendation run could name, whether it did, and whether they wrote to each other later.

    ``latest`` holds the users' places on ``run_date``, found like everything but the
    outcome from rows delivered up to then. Candidates are in one city, at most
    ``radius_km`` apart and without a message between them. ``recommended`` ones share a
    channel; ``accepted`` ones have a message sent on a later day, whenever delivered,
    so older messages that arrive late don't count. Columns: user_left, user_right,
    zone_id, recommended, accepted.
    """
    known = in_date_range(events, end=run_date)
    pairs = exclude_contacts(nearby_pairs(latest, radius_km, same_city=True), contact_edges(known)).select(
        "user_left", "user_right", F.col("l_act_city").alias("zone_id")
    )
    shared = shared_channel_counts(pairs, membership_rows(known).select("channel_id", "user_id").distinct())
    later = contact_edges(events.where(F.to_date("event.message_ts") > F.lit(run_date).cast("date"))).withColumn("wrote", F.lit(True))
    return pairs.join(shared, ["user_left", "user_right"], "left").join(later, ["user_left", "user_right"], "left").select(
        "user_left", "user_right", "zone_id", F.col("shared_channels").isNotNull().alias("recommended"), F.col("wrote").isNotNull().alias("accepted")
    )


def encounters(events: DataFrame, radius_km: float = 1.0, minutes: int = 30) -> DataFrame:
    """Pairs of users who were near each other at the same time, on how many days, and whether they have talked.

    Two users meet when each sent a message at most ``radius_km`` and ``minutes`` from one
    of the other's. A meeting's time is that of the earlier message. Columns: user_left,
    user_right, days, first_met, last_met, contacted.
    """
    sent = located_messages(events, require_sender=True).where(F.col("message_ts").isNotNull())
    seen = sent.select("user_id", "event_lat", "event_lon", "message_ts").distinct()
    # Zone-less times as whole microseconds, so that limits are exact.
    seen = seen.withColumn("moment", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("message_ts")))
    met = pairs_within_radius(seen, radius_km, "user_id", "event_lat", "event_lon", ["message_ts"], at="moment", within=minutes * 60_000_000)
    when = F.least("l_message_ts", "r_message_ts")
    by_day = met.groupBy("user_left", "user_right", F.to_date(when).alias("day")).agg(F.min(when).alias("first"), F.max(when).alias("last"))
    pairs = by_day.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("days"), F.min("first").alias("first_met"), F.max("last").alias("last_met"))
    talked = contact_edges(events).withColumn("talked", F.lit(True))
    return pairs.join(talked, ["user_left", "user_right"], "left").withColumn("contacted", F.col("talked").isNotNull()).drop("talked")


def first_members(members: DataFrame, n: int) -> DataFrame:
    """The first ``n`` memberships in (channel_id, user_id) order, exactly.

    The channel at which the running total passes ``n`` is found by narrowing a range of
    channel ids: each step counts the members in RANGES equal parts of it and goes on
    with the part that holds the ``n``-th, so no task or window sees all channels. Earlier
    channels are kept whole; that one keeps its smallest user ids, a top-k over its
    rows alone.
    """
    m = members.select("channel_id", "user_id")
    sizes = m.groupBy("channel_id").agg(F.count(F.lit(1)).alias("size")).cache()
    low, high, total = sizes.agg(F.min("channel_id"), F.max("channel_id"), F.sum("size")).first()
    if (total or 0) <= n:
        sizes.unpersist()
        return m
    before = 0
    while low < high:
        width = (high - low) // RANGES + 1
        part = F.expr(f"(CAST(channel_id AS DECIMAL(20, 0)) - ({low})) DIV {width}")
        counts = dict(sizes.where(F.col("channel_id").between(low, high)).groupBy(part).agg(F.sum("size")).collect())
        for at in sorted(counts):
            if before + counts[at] > n:
                break
            before += counts[at]
        low, high = low + at * width, min(high, low + (at + 1) * width - 1)
    sizes.unpersist()
    rest = m.where(F.col("channel_id") == F.lit(low)).orderBy("user_id").limit(n - before)
    return m.where(F.col("channel_id") < F.lit(low)).unionByName(rest)
