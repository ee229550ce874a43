"""Jobs checking the raw log and the city dictionary before the marts use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import quality
from geomarts.operators.messages import dedup_messages as one_row_per_message
from geomarts.plans import sql, tables
from geomarts.sources.sinks import replaced


def event_validation_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily totals, repeats, lateness and rule failures of the raw log, replacing the report at ``out`` if given."""
    return replaced(quality.event_validation_report(tables.events(spark, data_dir)), out)


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once."""
    return quality.duplicate_messages(tables.events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages by delivery lag in days."""
    return quality.late_arrivals(tables.events(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per message id."""
    return one_row_per_message(tables.events(spark, data_dir))


def zone_dictionary_validation(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """First problem of each city row, or ok."""
    return quality.validate_zone_dictionary(tables.cities(spark, data_dir), strict=strict)


def actor_id_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw actor id texts that are not whole numbers."""
    return quality.actor_id_parse_failures(tables.events(spark, data_dir))


# Plain-SQL statements of the jobs above, for checking them (see ``sql``).

EVENT_VALIDATION_REPORT_SQL = f"""WITH ev AS (SELECT *, {sql.ACTOR} AS actor_id FROM geo_events),
ids AS (SELECT event.message_id AS mid, count(*) AS n FROM geo_events
        WHERE event_type = 'message' AND event.message_id IS NOT NULL GROUP BY 1),
d AS (SELECT date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM geo_events) GROUP BY date)
SELECT ev.date, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS exact_repeats,
  count(*) FILTER (WHERE ev.event_type = 'message' AND ids.n > 1) AS repeated_ids,
  count(*) FILTER (WHERE ev.event_type = 'message' AND ev.event.message_ts IS NOT NULL
                   AND ev.date > CAST(ev.event.message_ts AS DATE)) AS late_messages,
  count(*) FILTER (WHERE ev.actor_id IS NULL) AS no_actor,
  count(*) FILTER (WHERE ev.lat IS NULL OR ev.lon IS NULL) AS no_position,
  count(*) FILTER (WHERE ev.event_type IS NULL OR ev.event_type NOT IN ('message', 'reaction', 'subscription')) AS unknown_type
FROM ev LEFT JOIN ids ON ids.mid = ev.event.message_id AND ev.event_type = 'message'
JOIN d ON d.date = ev.date
GROUP BY ev.date"""

DUPLICATE_MESSAGES_SQL = """WITH m AS (SELECT * FROM geo_events WHERE event_type = 'message' AND event.message_id IS NOT NULL)
SELECT event.message_id AS message_id, count(*) AS copies, count(DISTINCT date) AS dates, min(date) AS first_date,
  max(date) AS last_date, count(DISTINCT (event, event_type, lat, lon)) = 1 AS identical
FROM m GROUP BY 1 HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """SELECT CAST(date - CAST(event.message_ts AS DATE) AS INTEGER) AS lag_days, count(*) AS messages,
  count(DISTINCT CAST(event.message_ts AS DATE)) AS send_days
FROM geo_events WHERE event_type = 'message' AND event.message_ts IS NOT NULL GROUP BY 1"""

DEDUP_MESSAGES_SQL = """WITH m AS (
  SELECT event.message_id AS message_id, event.message_from AS message_from, event.message_to AS message_to,
         event.message_ts AS message_ts, event.message AS message, date, lat, lon
  FROM geo_events WHERE event_type = 'message')
(SELECT * FROM m WHERE message_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY date DESC, message_ts DESC NULLS LAST, message_from, message_to, lat, lon) = 1)
UNION ALL (SELECT * FROM m WHERE message_id IS NULL)"""

ACTOR_ID_PARSE_FAILURES_SQL = f"""WITH r AS (
  SELECT 'user' AS field, event."user" AS raw_value, date FROM geo_events
  UNION ALL SELECT 'reaction_from', event.reaction_from, date FROM geo_events
  UNION ALL SELECT 'subscription_user', event.subscription_user, date FROM geo_events)
SELECT field, raw_value, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM r WHERE raw_value IS NOT NULL AND {sql.bigint_text('raw_value')} IS NULL GROUP BY ALL"""
