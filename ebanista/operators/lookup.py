"""Swapping natural keys for ids while loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(batch: DataFrame, lookups: list[tuple[str, DataFrame, str, str, str]],
                 reason: str = "motivo") -> DataFrame:
    """Replace natural-key columns of ``batch`` by ids, keeping unmatched rows.

    Each lookup is ``(name, table, natural_key, id_column, batch_column)``:
    ``batch_column`` is matched exactly against ``natural_key`` of ``table``
    and replaced by ``id_column`` (null when nothing matches).  ``reason``
    names the first lookup that failed, in the order given, or is null when
    all succeeded.  Lookup tables are reduced to one id per natural key
    before the join, so a repeated key cannot multiply batch rows.
    """
    out = batch
    failed = []
    for name, table, natural_key, id_column, batch_column in lookups:
        ids = table.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(
            F.min(id_column).alias(f"__id_{name}"))
        out = out.join(ids, out[batch_column] == ids[natural_key], "left").drop(natural_key)
        failed.append((name, F.col(f"__id_{name}").isNull()))
    why = None
    for name, cond in reversed(failed):
        why = F.when(cond, F.lit(name)) if why is None else F.when(cond, F.lit(name)).otherwise(why)
    return out.withColumn(reason, why)
