"""User ids as they arrive: sometimes numbers, sometimes text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields that can name the actor of an event, in order of preference.
ACTOR_FIELDS = ("user", "message_from", "reaction_from", "subscription_user")

# An optionally signed whole number with optional white space around it.
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def parse_bigint(text) -> Column:
    """Read id text as a bigint; anything but a whole number in range is NULL.

    ``try_cast`` alone would accept nothing more, but the explicit pattern
    keeps the rule independent of cast leniency across Spark versions.
    Numeric input passes through unchanged.
    """
    c = F.col(text) if isinstance(text, str) else text
    s = c.cast("string")
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("long"))


def actor_id(payload: str = "event") -> Column:
    """Single actor id of an event: the first readable id among ACTOR_FIELDS."""
    return F.coalesce(*[parse_bigint(F.col(f"{payload}.{f}")) for f in ACTOR_FIELDS])
