"""Generic data checks.  Each returns the failing rows, never raises.

They are plain aggregations and anti-joins, so a check over a large table
costs one shuffle (often none, when the table is already partitioned by the
checked key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.operators.parts import by_key


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row; nulls are ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("veces"))
        .where(F.col("veces") > 1)
        .select(
            F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
            F.col(column).cast("string").alias("valor"), F.col("veces").cast("long"),
        )
    )


def check_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Null count of each column that has nulls, all columns in one pass."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).cast("long").alias("nulos")) for c in columns
    ])).alias("s"))
    return stacked.select(
        F.lit(table).alias("tabla"), "s.columna", "s.nulos"
    ).where(F.col("nulos") > 0)


def check_relationship(child: DataFrame, child_table: str, child_key: str, fk: str,
                       parent: DataFrame, parent_key: str, stored_bytes: int = 0) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    The missing keys are found first among the distinct child keys (combined
    map-side, so a key held by a third of the rows is one row), and the child
    rows holding them are picked out afterwards: the child table is never
    shuffled by a possibly skewed key, and the small set of missing keys is
    broadcast by adaptive execution.

    Give ``stored_bytes``, the size of the child table, where every key has few
    rows: so many different keys are dealt into parts of a fixed size instead.
    """
    parents = parent.select(F.col(parent_key).alias(fk))
    keys = child.select(fk).where(F.col(fk).isNotNull())
    if stored_bytes:
        parents, keys = by_key(parents, fk, stored_bytes), by_key(keys, fk, stored_bytes)
    parents, keys = parents.distinct(), keys.distinct()
    missing = keys.join(parents, fk, "left_anti")
    orphans = child.join(missing, fk, "left_semi")
    return orphans.select(
        F.lit(f"{child_table}.{fk}").alias("relacion"),
        F.col(child_key).cast("long").alias("hijo_id"),
        F.col(fk).cast("long").alias("valor"),
    )


def check_accepted(df: DataFrame, table: str, column: str, values: list[str]) -> DataFrame:
    """Values outside the accepted list, with the rows holding each; nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
        F.col(column).cast("string").alias("valor"), F.col("filas").cast("long"),
    )


def broken_rules(rules: dict[str, Column] | list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the rules a row breaks; a null operand passes.

    ``rules`` maps a rule name to a condition that must hold; a name may
    appear more than once (as a list of pairs) when it covers several columns.
    """
    pairs = rules.items() if isinstance(rules, dict) else rules
    tags = [F.when(~F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in pairs]
    if not tags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def quarantine(df: DataFrame, rules: dict[str, Column] | list[tuple[str, Column]]
               ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected); rejected rows carry ``reglas``."""
    tagged = df.withColumn("reglas", broken_rules(rules))
    accepted = tagged.where(F.size("reglas") == 0).drop("reglas")
    rejected = tagged.where(F.size("reglas") > 0)
    return accepted, rejected
