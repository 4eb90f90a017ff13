"""Pick one row per key by an explicit ordering, without a per-key sort.

`first_per_key` keeps, for each key, the row whose ordering tuple is smallest.
It is a `min(struct(...))` aggregate, so Spark combines rows map-side before
the shuffle: a key holding a third of the table still costs one row per map
task, unlike a `row_number()` window, which sends every row of a key to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp.

    Built from the calendar date and the time fields, so no time-zone rule
    (such as a daylight-saving jump of the session zone) can shift it.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86400 + F.hour(c).cast("long") * 3600 + F.minute(c).cast("long") * 60
    fraction = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return whole * 1_000_000 + fraction


def latest_first(ts: Column | str) -> Column:
    """Ordering key that sorts later timestamps first."""
    return -micros(ts)


def smallest_value(c: Column | str) -> list[Column]:
    """Ordering keys for "smallest value first", a null counting as no value (sorted last)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def largest_value(c: Column | str) -> list[Column]:
    """Ordering keys for "largest number first", nulls last."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), -c]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  carry: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per `keys`: the `carry` columns of the row with the smallest `order` tuple.

    Nulls in an ordering column sort first. `extra_aggs` are further aggregates
    computed over all rows of the key (for example a row count).
    """
    packed = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"__c{i}") for i, c in enumerate(carry)])
    out = df.groupBy(*keys).agg(F.min(packed).alias("__first"), *extra_aggs)
    extra_names = [c for c in out.columns if c not in (*keys, "__first")]
    return out.select(*keys, *[F.col(f"__first.__c{i}").alias(c) for i, c in enumerate(carry)],
                      *extra_names)
