"""Current rows of raw tables that land with repeats and change feeds.

A sync in append mode lands exact repeats of a row, and tables with a change
feed land every version of a row.  Both reductions below are aggregations by
key, so Spark combines rows map-side before the shuffle and a key with many
versions never has to sit whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_by_key(df: DataFrame, key: str | list[str], cursor: str) -> DataFrame:
    """Newest version per key: the row with the greatest ``cursor``.

    A null cursor loses to any timestamp.  Ties (exact copies) are broken by
    the remaining columns, so the result never depends on arrival order.
    Implemented as a ``max`` of a struct led by the cursor, which aggregates
    partially on each partition before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != cursor]
    packed = F.struct(F.col(cursor).alias("__cursor"), *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    return out.select(
        *keys,
        *[F.col(f"__row.{c}").alias(c) for c in rest],
        F.col("__row.__cursor").alias(cursor),
    ).select(*df.columns)
