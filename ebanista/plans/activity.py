"""Customers who bought in any run of days, from stored daily figures.

A day's customers are kept as a sketch that estimates how many different ones there are and merges with
those of other days.  Days are merged into blocks of 1, 2, 4, ... days, so any run of days is made of a
few blocks and the sales are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.functions.columns import div, money
from ebanista.plans.staging import Staged

# 2^16 registers (64 KB): a standard error of 0.4 %.
SKETCH_BITS = 16
# The largest blocks have 2^8 days.
LEVELS = 9


def daily_customers(st: Staged, totals: DataFrame) -> DataFrame:
    """Sales and the sketch of customers of each day with sales."""
    return st.venta.join(totals.select("venta_id", F.col("total_venta").alias("total")), "venta_id").groupBy(
        F.col("fecha_venta").alias("fecha")).agg(
        F.sum("total").alias("ventas"), F.hll_sketch_agg("cliente_id", SKETCH_BITS).alias("clientes"))


def day_blocks(daily: DataFrame) -> DataFrame:
    """Blocks of 2^nivel days; block ``bloque`` starts ``bloque * 2^nivel`` days after 1970-01-01."""
    levels = daily.withColumn("nivel", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    block = F.floor(F.unix_date("fecha") / F.pow(F.lit(2), F.col("nivel")))
    return levels.groupBy("nivel", block.alias("bloque")).agg(
        F.sum("ventas").alias("ventas"), F.hll_union_agg("clientes").alias("clientes"))


def blocks_between(first: Column, end: Column) -> Column:
    """The blocks (``nivel``, ``bloque``) that make up the days from ``first`` up to, not including, ``end``.

    At each level the blocks left over at either edge are taken; the rest goes to the next level.  All
    blocks that remain at the last level are taken, so longer runs only need more of them.
    """
    def edges(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        left, right = F.ceil(first / size), F.floor(end / size)
        last = level == LEVELS - 1
        inner = F.when(last & (left < right), F.sequence(left, right - 1))
        odd_left = F.when(~last & (left % 2 != 0) & (left < right), F.array(left))
        odd_right = F.when(~last & (right % 2 != 0) & (left + F.abs(left % 2) < right), F.array(right - 1))
        taken = F.concat(*[F.coalesce(part, F.array().cast("array<bigint>")) for part in (inner, odd_left, odd_right)])
        return F.transform(taken, lambda b: F.struct(level.alias("nivel"), b.alias("bloque")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), edges))


def active_customers(blocks: DataFrame, periods: DataFrame) -> DataFrame:
    """Customers and sales of the ``dias`` days up to and including ``fecha``, for each row of ``periods``."""
    end = F.unix_date("fecha") + 1
    parts = periods.select("fecha", "dias", F.inline(blocks_between(end - F.col("dias"), end)))
    found = parts.join(blocks, ["nivel", "bloque"]).groupBy("fecha", "dias").agg(
        F.sum("ventas").alias("ventas"), F.hll_sketch_estimate(F.hll_union_agg("clientes")).alias("n"))
    total, customers = money(F.coalesce("ventas", F.lit(0))), F.coalesce("n", F.lit(0))
    return periods.join(found, ["fecha", "dias"], "left").select(
        "fecha", "dias", customers.alias("clientes"), total.alias("total_ventas"), div(total, customers).alias("venta_por_cliente"))


def periods_up_to_each_day(daily: DataFrame, lengths: list[int]) -> DataFrame:
    """Every date from the first to the last of ``daily``, with each length of period."""
    days = daily.agg(F.min("fecha").alias("a"), F.max("fecha").alias("b")).where("a is not null")
    return days.select(F.explode(F.sequence("a", "b")).alias("fecha")).withColumn(
        "dias", F.explode(F.array(*[F.lit(n) for n in lengths])))
