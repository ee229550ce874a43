"""Plain-SQL statements of what the jobs compute, for checking them.

Each job module keeps, beside its job, a ``<JOB>_SQL`` constant written in
the most direct form (cross joins, self-joins, ranking windows) for DuckDB
over views named after the tables: ``geo_events``, ``cities``,
``raw_cities`` and ``tz_shapes``. The jobs compute the same results by other
plans; the tests run both and compare. This module holds the common parts.
"""

from __future__ import annotations

# Great-circle distance in km on a sphere of radius 6371, arcsine argument capped at 1.
HAVERSINE = """(2 * 6371.0 * asin(sqrt(CASE WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)))"""
_A = (
    "pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)"
)


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return HAVERSINE.format(a=_A.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2))


def bigint_text(expr: str) -> str:
    """Id text read as bigint: only an optionally signed whole number, white space allowed."""
    return f"(CASE WHEN regexp_matches(CAST({expr} AS VARCHAR), '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(CAST({expr} AS VARCHAR), ' \t\n\r') AS BIGINT) END)"


ACTOR = (
    "coalesce("
    + ", ".join(bigint_text(e) for e in ('event."user"', "event.message_from", "event.reaction_from", "event.subscription_user"))
    + ")"
)

CANDIDATES = "cand AS (SELECT city, city_lat, city_lon, timezone FROM cities WHERE city_lat IS NOT NULL AND city_lon IS NOT NULL)"


def located_cte(require_sender: bool) -> str:
    sender = " AND event.message_from IS NOT NULL" if require_sender else ""
    closer = "" if require_sender else "distance_km, "
    return f"""loc AS (
  SELECT row_number() OVER () AS rid, event.message_id AS message_id, event.message_from AS user_id,
         event.message_ts AS message_ts, lat AS event_lat, lon AS event_lon, date
  FROM geo_events
  WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL{sender}
),
near AS (
  SELECT l.*, c.city, c.city_lat, c.city_lon, c.timezone,
         {haversine('l.event_lat', 'l.event_lon', 'c.city_lat', 'c.city_lon')} AS distance_km
  FROM loc l CROSS JOIN cand c
  QUALIFY row_number() OVER (PARTITION BY l.rid ORDER BY distance_km, c.city) = 1
),
ecc AS (
  (SELECT * EXCLUDE (rid) FROM near WHERE message_id IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY message_id
     ORDER BY date DESC NULLS LAST, message_ts DESC NULLS LAST, {closer}city, event_lat, event_lon, user_id) = 1)
  UNION ALL
  (SELECT * EXCLUDE (rid) FROM near WHERE message_id IS NULL)
)"""


# Located messages, one per id, with the nearest city: CTEs cand, loc, near, ecc.
CLOSEST_CITY_CTES = CANDIDATES + ",\n" + located_cte(False)

# The same over messages with a sender.
SENDER_CLOSEST_CITY_CTES = CANDIDATES + ",\n" + located_cte(True)

# Each sender's latest located message (CTE ulc), after SENDER_CLOSEST_CITY_CTES.
LAST_CITY_CTE = """ulc AS (
  SELECT user_id, city AS act_city, date, message_ts, timezone, event_lat AS user_lat, event_lon AS user_lon
  FROM ecc WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY date DESC NULLS LAST, message_ts DESC NULLS LAST, message_id DESC NULLS LAST, city, event_lat, event_lon) = 1
)"""

# Runs of consecutive active days per user and city (CTEs days, runs), after SENDER_CLOSEST_CITY_CTES.
RUNS_CTES = """days AS (SELECT user_id, city, date, count(*) AS messages FROM ecc GROUP BY ALL),
isl AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id, city ORDER BY date) AS INTEGER) AS grp FROM days),
runs AS (SELECT user_id, city, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days FROM isl GROUP BY user_id, city, grp)"""


def home_cte(min_days: int = 10) -> str:
    return f"""home AS (
  SELECT user_id, city AS home_city, last_day AS home_last_day, days AS home_days FROM runs WHERE days >= {min_days}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_day DESC, days DESC, city) = 1
)"""


# Previous city of each sender's message in timeline order (CTE prev), after SENDER_CLOSEST_CITY_CTES.
PREV_CITY_CTE = """prev AS (
  SELECT *, lag(city) OVER (PARTITION BY user_id
    ORDER BY date NULLS FIRST, message_ts NULLS FIRST, message_id NULLS FIRST, city, event_lat, event_lon) AS prev_city
  FROM ecc
)"""

# Members: distinct (channel, user) of subscriptions (CTE members).
MEMBERS_CTE = f"""members AS (
  SELECT DISTINCT event.subscription_channel AS channel_id, {bigint_text('event."user"')} AS user_id
  FROM geo_events
  WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL AND {bigint_text('event."user"')} IS NOT NULL
)"""

# Contacts: canonical pairs with a message either way (CTE contacts).
CONTACTS_CTE = """contacts AS (
  SELECT DISTINCT least(event.message_from, event.message_to) AS user_left, greatest(event.message_from, event.message_to) AS user_right
  FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
)"""


def nearby_cte(radius_km: float = 1.0) -> str:
    """All user pairs within the radius (CTE nearby), after LAST_CITY_CTE."""
    return f"""nearby AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.act_city AS l_city, b.act_city AS r_city, a.timezone AS l_tz,
         {haversine('a.user_lat', 'a.user_lon', 'b.user_lat', 'b.user_lon')} AS distance_km
  FROM ulc a JOIN ulc b ON a.user_id < b.user_id
  WHERE {haversine('a.user_lat', 'a.user_lon', 'b.user_lat', 'b.user_lon')} <= {float(radius_km)}
)"""


def recommend_cte(radius_km: float = 1.0) -> str:
    """Friend recommendations without the run stamps (CTE recs)."""
    return f"""{nearby_cte(radius_km)},
{MEMBERS_CTE},
{CONTACTS_CTE},
recs AS (
  SELECT n.user_left, n.user_right, n.l_city AS zone_id, n.l_tz AS timezone, count(*) AS shared_channels
  FROM nearby n
  JOIN members ma ON ma.user_id = n.user_left
  JOIN members mb ON mb.user_id = n.user_right AND mb.channel_id = ma.channel_id
  WHERE n.l_city = n.r_city
    AND NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = n.user_left AND c.user_right = n.user_right)
  GROUP BY ALL
)"""


# Events with the unified actor (CTE ev).
ACTOR_EVENTS_CTE = f"""ev AS (SELECT *, {ACTOR} AS actor_id FROM geo_events)"""
