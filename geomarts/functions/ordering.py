"""Sort keys for picking one row per group with an aggregate instead of a window.

``min(struct(key..., payload))`` returns the payload of the first row in the
order the key encodes. Unlike ``row_number()`` over a window, the aggregate
combines rows on the map side before the shuffle, so a key that holds a large
share of all rows (a broadcasting account, say) never lands whole in one task.

Struct comparison is field by field with NULL before any value, so each
ordering column becomes two fields: a NULL flag placing NULLs first or last,
then the value, negated when the order is descending.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def asc(col, nulls_last: bool = False) -> list[Column]:
    c = _c(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, c]


def desc_date(col, nulls_last: bool = True) -> list[Column]:
    c = _c(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, -F.unix_date(c)]


def desc_ts(col, nulls_last: bool = True) -> list[Column]:
    """Descending zone-less timestamp: microseconds before the epoch, exact."""
    c = _c(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, F.timestamp_diff("MICROSECOND", c, F.lit(_EPOCH).cast("timestamp_ntz"))]


def desc_long(col, nulls_last: bool = True) -> list[Column]:
    """Descending integer; bitwise NOT reverses the order without overflow."""
    c = _c(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, F.bitwise_not(c.cast("long"))]


def desc_double(col, nulls_last: bool = True) -> list[Column]:
    c = _c(col)
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, -c]


def sort_key(*parts: list[Column]) -> Column:
    """Flatten key parts into one struct usable with ``min``."""
    fields = [c.alias(f"k{i}") for i, c in enumerate(x for p in parts for x in p)]
    return F.struct(*fields)


def first_by(key: Column, payload_cols: list[str], name: str = "pick") -> Column:
    """Aggregate returning the payload struct of the row with the smallest key."""
    return F.min(F.struct(key.alias("key"), F.struct(*[F.col(c) for c in payload_cols]).alias("row"))).alias(name)
