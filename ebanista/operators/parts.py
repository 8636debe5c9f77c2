"""Bringing the rows of a key together in parts that fit in a task's memory.

Adaptive execution merges the parts of a shuffle by their compressed size.  Rows of
numbers compress well: a merged part of 64 MB can hold millions of them, which take
gigabytes once a task joins or aggregates them.  So large tables are dealt into a number
of parts that follows from their stored size, and a part stays as large as it is when
the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Stored size (Parquet) of the rows of one part: under a million sale lines.
PART_BYTES = 8 * 1024 * 1024


def by_key(df: DataFrame, key: str, stored_bytes: int) -> DataFrame:
    """``df`` with the rows of a key in one part; ``stored_bytes`` is the size of the table it comes from.

    Tables dealt for the same size are joined on their keys without another shuffle.
    """
    parts = -(-stored_bytes // PART_BYTES)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(parts, key)
