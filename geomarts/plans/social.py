"""Jobs over the social graph: channels, contacts and friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.time import iso_week, iso_week_year
from geomarts.operators import social
from geomarts.operators.graph import connected_components
from geomarts.operators.messages import located_messages
from geomarts.operators.spatial import nearest_zone
from geomarts.operators.timeline import latest_location
from geomarts.plans import marts, sql, tables
from geomarts.plans.refresh import dataset_path
from geomarts.sources.events import in_date_range
from geomarts.sources.sinks import replaced, work_root

# Trial runs of the original job kept only this many memberships.
TRIAL_MEMBER_CAP = 2_000_000


def _latest(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    """Each user's current city, written once: the jobs read it several times, and it is far smaller than the log."""
    work_root(spark)
    return marts.current_cities(events, tables.cities(spark, data_dir)).checkpoint()


def friend_recommend_mart(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, as_of=None, start=None, end=None, out: str | None = None
) -> DataFrame:
    """Pairs sharing a channel, in one city within the radius, never in contact.

    Reads the days from ``start`` to ``end``. With a folder ``out``, replaces the dataset
    ``friend_recommend`` there.
    """
    ev = tables.events(spark, data_dir, start, end)
    found = marts.friend_recommend(ev, _latest(spark, data_dir, ev), radius_km, as_of)
    return replaced(found, None if out is None else dataset_path(out, "friend_recommend"))


def friend_recommend_capped(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0, as_of=None, n: int = TRIAL_MEMBER_CAP
) -> DataFrame:
    """The recommendation with memberships cut to the first ``n`` in (channel, user) order."""
    ev = tables.events(spark, data_dir)
    return marts.friend_recommend(ev, _latest(spark, data_dir, ev), radius_km, as_of, member_cap=n)


def channel_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channel memberships with first day and subscription rows."""
    return social.channel_memberships(tables.events(spark, data_dir))


def channel_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each channel and the member pairs they imply."""
    return social.channel_sizes(social.channel_memberships(tables.events(spark, data_dir)))


def co_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of users sharing a channel, with the number of shared channels."""
    return social.co_member_pairs(social.channel_memberships(tables.events(spark, data_dir)))


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs who exchanged messages, with counts in each direction."""
    return social.contact_pairs(tables.events(spark, data_dir))


def reciprocal_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where each user messaged the other."""
    return social.reciprocal_contacts(social.contact_pairs(tables.events(spark, data_dir)))


def nearby_pairs_without_contact(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Users in the same city within the radius who never exchanged a message."""
    ev = tables.events(spark, data_dir)
    near = social.nearby_pairs(_latest(spark, data_dir, ev), radius_km, same_city=True)
    return social.exclude_contacts(near, social.contact_edges(ev)).select(
        "user_left", "user_right", F.col("l_act_city").alias("zone_id"), "distance_km"
    )


def _members_in_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = tables.events(spark, data_dir)
    members = social.channel_memberships(ev).select("channel_id", "user_id")
    latest = _latest(spark, data_dir, ev).select("user_id", F.col("act_city").alias("city"))
    return members.join(latest, "user_id")


def channel_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each channel currently in each city, and their share of the channel."""
    placed = _members_in_cities(spark, data_dir)
    per_city = placed.groupBy("channel_id", "city").agg(F.count(F.lit(1)).alias("members"))
    w = Window.partitionBy("channel_id")
    return per_city.withColumn("share", F.col("members") / F.sum("members").over(w))


def top_channels_per_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` channels with most members currently in each city."""
    per_city = _members_in_cities(spark, data_dir).groupBy("city", "channel_id").agg(
        F.count(F.lit(1)).alias("members")
    )
    w = Window.partitionBy("city").orderBy(F.col("members").desc(), F.col("channel_id").asc())
    return (
        per_city.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", "rank", "channel_id", "members")
    )


def recommendation_counts_per_city(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """Per city: recommended pairs, users receiving one, the busiest user and shared channels."""
    recs = friend_recommend_mart(spark, data_dir, radius_km)
    ends = recs.select("zone_id", F.explode(F.array("user_left", "user_right")).alias("user_id"))
    per_user = ends.groupBy("zone_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    users = per_user.groupBy("zone_id").agg(F.count(F.lit(1)).alias("users"), F.max("n").alias("max_per_user"))
    pairs = recs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("pairs"), F.sum("shared_channels").alias("shared_channels"))
    return pairs.join(users, "zone_id").select("zone_id", "pairs", "users", "max_per_user", "shared_channels")


def recommendations_per_user(spark: SparkSession, data_dir: str, radius_km: float = 1.0) -> DataFrame:
    """For each user, the recommended people, most shared channels first."""
    recs = friend_recommend_mart(spark, data_dir, radius_km)
    both = recs.select(
        F.col("user_left").alias("user_id"), F.col("user_right").alias("other"), "zone_id", "shared_channels"
    ).unionByName(
        recs.select(F.col("user_right").alias("user_id"), F.col("user_left").alias("other"), "zone_id", "shared_channels")
    )
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("shared_channels")).alias("k"), F.col("other").alias("other"))))
    return both.groupBy("user_id").agg(F.first("zone_id").alias("zone_id"), ranked.alias("c")).select(
        "user_id",
        "zone_id",
        F.transform("c", lambda s: s["other"]).alias("candidates"),
        F.size("c").alias("candidate_count"),
    )


def user_encounters(spark: SparkSession, data_dir: str, radius_km: float = 1.0, minutes: int = 30) -> DataFrame:
    """Pairs of users who were near each other at the same time: friend suggestions from real encounters."""
    return social.encounters(tables.events(spark, data_dir), radius_km, minutes)


def channel_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each user, the ``k`` channels not yet joined that most of the people they message with have joined."""
    ev = tables.events(spark, data_dir)
    return social.channels_of_contacts(social.membership_rows(ev), social.contact_edges(ev), k)


def recommendation_acceptance(spark: SparkSession, data_dir: str, run_date: str = "2022-05-31", radius_km: float = 1.0) -> DataFrame:
    """Per city, the share of pairs recommended on ``run_date`` who wrote to each other later, beside near pairs without a shared channel."""
    ev = tables.events(spark, data_dir)
    located = nearest_zone(located_messages(in_date_range(ev, end=run_date), require_sender=True), tables.cities(spark, data_dir), lat="event_lat", lon="event_lon")
    pairs = social.accepted_pairs(ev, latest_location(located), run_date, radius_km)
    return pairs.groupBy("zone_id", "recommended").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("accepted").alias("accepted"), (F.count_if("accepted") / F.count(F.lit(1))).alias("share")
    )


def channel_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New members per channel and ISO week, with the running total."""
    joins = social.channel_memberships(tables.events(spark, data_dir))
    weekly = joins.groupBy(
        "channel_id", iso_week_year("first_date").alias("iso_year"), iso_week("first_date").alias("week")
    ).agg(F.count(F.lit(1)).alias("new_members"))
    w = Window.partitionBy("channel_id").orderBy("iso_year", "week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("total_members", F.sum("new_members").over(w))


def approx_top_channels(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most joined channels by subscription rows.

    One pass: counts are combined per channel on the map side (so the
    shuffle carries one row per channel and partition, not per subscription)
    and the top ``k`` are taken with a distributed top-k. The counts are
    exact, which meets any error bound asked of an estimate.
    """
    subs = tables.events(spark, data_dir).where(
        (F.col("event_type") == "subscription") & F.col("event.subscription_channel").isNotNull()
    )
    counts = subs.groupBy(F.col("event.subscription_channel").alias("channel_id")).agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counts.orderBy(F.col("est_rows").desc(), F.col("channel_id").asc()).limit(k)


def contact_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of users linked by messages, either direction."""
    edges = social.contact_edges(tables.events(spark, data_dir)).select(
        F.col("user_left").alias("src"), F.col("user_right").alias("dst")
    )
    return connected_components(edges)


# Plain-SQL statements of the jobs above, for checking them (see ``sql``).

_LATEST = f"WITH {sql.SENDER_CLOSEST_CITY_CTES}, {sql.LAST_CITY_CTE}"

CHANNEL_MEMBERSHIPS_SQL = f"""SELECT event.subscription_channel AS channel_id, {sql.bigint_text('event."user"')} AS user_id,
  min(date) AS first_date, count(*) AS subscriptions
FROM geo_events
WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL AND {sql.bigint_text('event."user"')} IS NOT NULL
GROUP BY ALL"""

CHANNEL_SIZES_SQL = f"""WITH {sql.MEMBERS_CTE}
SELECT channel_id, count(*) AS members, CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS member_pairs FROM members GROUP BY ALL"""

CO_MEMBER_PAIRS_SQL = f"""WITH {sql.MEMBERS_CTE}
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
FROM members a JOIN members b ON a.channel_id = b.channel_id AND a.user_id < b.user_id GROUP BY ALL"""

CONTACT_PAIRS_SQL = """WITH c AS (
  SELECT event.message_from AS f, event.message_to AS t, date FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
    AND event.message_from <> event.message_to)
SELECT least(f, t) AS user_left, greatest(f, t) AS user_right,
  count(*) FILTER (WHERE f < t) AS left_to_right, count(*) FILTER (WHERE f > t) AS right_to_left,
  min(date) AS first_date, max(date) AS last_date
FROM c GROUP BY ALL"""

RECIPROCAL_CONTACTS_SQL = f"""WITH p AS ({CONTACT_PAIRS_SQL})
SELECT user_left, user_right, left_to_right + right_to_left AS messages FROM p WHERE left_to_right > 0 AND right_to_left > 0"""

NEARBY_PAIRS_WITHOUT_CONTACT_SQL = f"""{_LATEST}, {sql.nearby_cte(1.0)}, {sql.CONTACTS_CTE}
SELECT n.user_left, n.user_right, n.l_city AS zone_id, n.distance_km FROM nearby n
WHERE n.l_city = n.r_city
  AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = n.user_left AND c.user_right = n.user_right)"""

_PLACED = f"""{_LATEST}, {sql.MEMBERS_CTE},
placed AS (SELECT m.channel_id, m.user_id, u.act_city AS city FROM members m JOIN ulc u USING (user_id))"""

CHANNEL_CITY_REACH_SQL = f"""{_PLACED},
pc AS (SELECT channel_id, city, count(*) AS members FROM placed GROUP BY ALL)
SELECT channel_id, city, members, members / sum(members) OVER (PARTITION BY channel_id) AS share FROM pc"""

TOP_CHANNELS_PER_CITY_SQL = f"""{_PLACED},
pc AS (SELECT city, channel_id, count(*) AS members FROM placed GROUP BY ALL)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY members DESC, channel_id) AS INTEGER) AS rank, channel_id, members
FROM pc QUALIFY rank <= 10"""

RECOMMENDATION_COUNTS_PER_CITY_SQL = f"""{_LATEST}, {sql.recommend_cte(1.0)},
ends AS (SELECT zone_id, user_left AS u FROM recs UNION ALL SELECT zone_id, user_right FROM recs),
pu AS (SELECT zone_id, u, count(*) AS n FROM ends GROUP BY ALL),
agg AS (SELECT zone_id, count(*) AS users, max(n) AS max_per_user FROM pu GROUP BY zone_id)
SELECT r.zone_id, count(*) AS pairs, any_value(a.users) AS users, any_value(a.max_per_user) AS max_per_user,
       sum(r.shared_channels) AS shared_channels
FROM recs r JOIN agg a USING (zone_id) GROUP BY r.zone_id"""

RECOMMENDATIONS_PER_USER_SQL = f"""{_LATEST}, {sql.recommend_cte(1.0)},
both_sides AS (
  SELECT user_left AS user_id, user_right AS other, zone_id, shared_channels FROM recs
  UNION ALL SELECT user_right, user_left, zone_id, shared_channels FROM recs)
SELECT user_id, any_value(zone_id) AS zone_id, list(other ORDER BY shared_channels DESC, other) AS candidates,
       CAST(count(*) AS INTEGER) AS candidate_count
FROM both_sides GROUP BY user_id"""

USER_ENCOUNTERS_SQL = f"""WITH {sql.CONTACTS_CTE},
m AS (SELECT DISTINCT event.message_from AS u, event.message_ts AS t, lat, lon FROM geo_events
      WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL),
met AS (SELECT a.u AS user_left, b.u AS user_right, least(a.t, b.t) AS t
        FROM m a JOIN m b ON b.t BETWEEN a.t - INTERVAL 30 MINUTE AND a.t + INTERVAL 30 MINUTE AND a.u < b.u
        WHERE {sql.haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0)
SELECT user_left, user_right, count(DISTINCT CAST(t AS DATE)) AS days, min(t) AS first_met, max(t) AS last_met,
       any_value(c.user_left IS NOT NULL) AS contacted
FROM met LEFT JOIN contacts c USING (user_left, user_right) GROUP BY user_left, user_right"""

CHANNEL_RECOMMENDATIONS_SQL = f"""WITH {sql.MEMBERS_CTE}, {sql.CONTACTS_CTE},
links AS (SELECT user_left AS user_id, user_right AS contact FROM contacts WHERE user_left <> user_right
          UNION ALL SELECT user_right, user_left FROM contacts WHERE user_left <> user_right),
counted AS (SELECT l.user_id, m.channel_id, count(*) AS contacts FROM links l JOIN members m ON m.user_id = l.contact GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY contacts DESC, channel_id) AS INTEGER) AS rank, channel_id, contacts
FROM counted ANTI JOIN members USING (user_id, channel_id) QUALIFY rank <= 10"""

RECOMMENDATION_ACCEPTANCE_SQL = f"""WITH whole AS (SELECT * FROM main.geo_events),
geo_events AS (SELECT * FROM whole WHERE date <= DATE '2022-05-31'),
{sql.SENDER_CLOSEST_CITY_CTES}, {sql.LAST_CITY_CTE}, {sql.nearby_cte(1.0)}, {sql.MEMBERS_CTE}, {sql.CONTACTS_CTE},
later AS (SELECT DISTINCT least(event.message_from, event.message_to) AS user_left, greatest(event.message_from, event.message_to) AS user_right
          FROM whole WHERE event_type = 'message' AND CAST(event.message_ts AS DATE) > DATE '2022-05-31'),
pairs AS (SELECT user_left, user_right, l_city AS zone_id FROM nearby ANTI JOIN contacts USING (user_left, user_right) WHERE l_city = r_city),
marked AS (
  SELECT zone_id,
         EXISTS (FROM members a JOIN members b USING (channel_id) WHERE a.user_id = user_left AND b.user_id = user_right) AS recommended,
         EXISTS (FROM later l WHERE l.user_left = p.user_left AND l.user_right = p.user_right) AS accepted
  FROM pairs p)
SELECT zone_id, recommended, count(*) AS pairs, count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE accepted) / count(*) AS share
FROM marked GROUP BY ALL"""

CHANNEL_GROWTH_WEEKLY_SQL = f"""WITH j AS ({CHANNEL_MEMBERSHIPS_SQL}),
wk AS (SELECT channel_id, CAST(isoyear(first_date) AS INTEGER) AS iso_year, CAST(weekofyear(first_date) AS INTEGER) AS week,
       count(*) AS new_members FROM j GROUP BY ALL)
SELECT *, sum(new_members) OVER (PARTITION BY channel_id ORDER BY iso_year, week) AS total_members FROM wk"""
