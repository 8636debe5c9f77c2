"""Table maintenance without in-place updates.

Parquet tables cannot be updated in place, so every maintenance step below
builds the next version of a table as a DataFrame; the caller writes it as a
new version (``ebanista.sources.sinks.write_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.config import work_dir
from ebanista.operators.dedup import latest_by_key


def append_dedup(target: DataFrame | None, batch: DataFrame, key: str | list[str],
                 cursor: str) -> DataFrame:
    """Incremental sync: keep the newest row per key across target and batch.

    ``max`` by cursor is commutative and idempotent, so the result does not
    depend on how rows were split into batches, their order, or a batch being
    applied twice.  Keys never disappear.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_by_key(rows, key, cursor)


def update_where(target: DataFrame, changes: DataFrame, key: str,
                 columns: dict[str, str], stamp_column: str | None = None,
                 stamp: Column | None = None) -> DataFrame:
    """Patch ``columns`` of target rows whose key appears in ``changes``.

    ``columns`` maps a target column to the change column that replaces it.
    Matched rows also get ``stamp_column`` set to ``stamp``; keys without a
    match in the target change nothing.  Applying the same changes twice gives
    the same rows.
    """
    ch = changes.select(
        F.col(key), F.lit(True).alias("__hit"),
        *[F.col(src).alias(f"__new_{dst}") for dst, src in columns.items()])
    j = target.join(ch, key, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).cast(
                target.schema[c].dataType).alias(c))
        elif stamp_column is not None and c == stamp_column:
            out.append(F.when(hit, stamp).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def insert_missing(target: DataFrame, batch: DataFrame, keys: list[str],
                   order: list[str], checkpoint: bool = True) -> DataFrame:
    """Insert batch rows unless a row already holds one of their unique keys.

    Rows are taken one by one in ``order`` (ascending, nulls first); a row is
    inserted unless an inserted row (or a target row) already has the same
    value in any of ``keys``.  A null key value never conflicts.

    This first-wins rule is a greedy matching, computed in rounds rather than
    row by row: in each round every undecided row that comes first among the
    undecided rows of each of its key values is inserted (such rows never
    conflict with each other), and the rows they block are dropped.  Each
    round decides at least the earliest undecided row, and in practice a
    handful of rounds decides everything.  Every round ends in a checkpoint,
    so the plan does not grow with the number of rounds.
    """
    if checkpoint:
        work_dir(batch.sparkSession)
    ordered = batch.withColumn("__ord", F.struct(*[F.col(c) for c in order]))
    taken = {k: target.select(k).where(F.col(k).isNotNull()).distinct() for k in keys}
    undecided = ordered
    for k in keys:
        undecided = undecided.join(taken[k], k, "left_anti")
    inserted = None
    while True:
        if checkpoint:
            undecided = undecided.checkpoint()
        if undecided.isEmpty():
            break
        firsts = undecided
        for k in keys:
            m = undecided.where(F.col(k).isNotNull()).groupBy(k).agg(F.min("__ord").alias(f"__min_{k}"))
            firsts = firsts.join(m, k, "left").where(
                F.col(k).isNull() | (F.col("__ord") == F.col(f"__min_{k}"))).drop(f"__min_{k}")
        if checkpoint:
            firsts = firsts.checkpoint()
        inserted = firsts if inserted is None else inserted.unionByName(firsts)
        for k in keys:
            used = firsts.select(k).where(F.col(k).isNotNull()).distinct()
            undecided = undecided.join(used, k, "left_anti")
    if inserted is None:
        return target
    return target.unionByName(inserted.drop("__ord").select(*target.columns))
