"""Time comparisons: month-to-date, prior month, prior year, axes and titles.

Sales are first reduced to one row per month (or per day), a table whose
size depends on the calendar and not on the data volume.  A prior period is
found by joining on a shifted period index, never by ``lag``, so a missing
month cannot shift the comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebanista.functions.columns import (
    blank_sub, div, kpi_arrow, kpi_color, money, month_index, spanish_month,
)
from ebanista.plans.marts import Marts, key_date, key_day, key_month, key_year
from ebanista.plans.measures import calendar_months, calendar_years, monthly_sales


def daily_sales(m: Marts) -> DataFrame:
    return m.fact_ventas.groupBy("tiempo_key").agg(F.sum("subtotal").alias("ventas")).select(
        key_date().alias("fecha"), key_year().alias("anio"), key_month().alias("mes"),
        key_day().alias("dia"), "ventas",
    )


def month_to_date_sales(m: Marts) -> DataFrame:
    """Sales from the first of the month through each calendar date."""
    days = daily_sales(m).select("fecha", "ventas")
    cal = m.dim_tiempo.select("fecha", F.lit(True).alias("en_calendario"))
    j = days.join(cal, "fecha", "full_outer")
    w = Window.partitionBy(F.year("fecha"), F.month("fecha")).orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("acum", F.sum("ventas").over(w))
    return j.where(F.col("en_calendario") & F.col("acum").isNotNull()).select(
        "fecha", money("acum").alias("venta_acumulada_mes"))


def previous_year_in_months(m: Marts) -> DataFrame:
    """Per calendar year: its sales and last year's sales in the months it has."""
    ms = monthly_sales(m)
    this_year = ms.groupBy("anio").agg(F.sum("ventas").alias("total_ventas"))
    last = ms.select((F.col("anio") + 1).alias("anio"), "mes", F.col("ventas").alias("prev"))
    prev = calendar_months(m).join(last, ["anio", "mes"]).groupBy("anio").agg(
        F.sum("prev").alias("ventas_anio_previo"))
    return calendar_years(m).join(this_year, "anio", "left").join(prev, "anio", "left")


def yoy_columns(df: DataFrame) -> list:
    var = blank_sub("total_ventas", "ventas_anio_previo")
    pct = div(var, "ventas_anio_previo")
    return [
        money("total_ventas").alias("total_ventas"),
        money("ventas_anio_previo").alias("ventas_anio_previo"),
        money(var).alias("variacion"),
        pct.alias("pct_variacion"),
    ]


def prior_year_same_period(m: Marts, growth: str = "1.20") -> DataFrame:
    """Sales against the previous year's sales in the same months, with a target."""
    j = previous_year_in_months(m)
    var = blank_sub("total_ventas", "ventas_anio_previo")
    pct = div(var, "ventas_anio_previo")
    return j.select(
        F.col("anio").cast("int"), *yoy_columns(j),
        money(F.col("ventas_anio_previo") * F.lit(growth).cast("decimal(4,2)")).alias("meta"),
        kpi_arrow(pct).alias("kpi"), kpi_color(pct).alias("kpi_color"),
    )


def prior_month_comparison(m: Marts) -> DataFrame:
    """Sales of each calendar month against the whole previous month."""
    ms = monthly_sales(m).select(month_index("anio", "mes").alias("i"), "ventas")
    prev = ms.select((F.col("i") + 1).alias("i"), F.col("ventas").alias("venta_mes_anterior"))
    cur = ms.withColumnRenamed("ventas", "total_ventas")
    cal = calendar_months(m).withColumn("i", month_index("anio", "mes"))
    j = cal.join(cur, "i", "left").join(prev, "i", "left")
    var = blank_sub("total_ventas", "venta_mes_anterior")
    pct = div(var, "venta_mes_anterior")
    return j.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("total_ventas").alias("total_ventas"),
        money("venta_mes_anterior").alias("venta_mes_anterior"),
        money(var).alias("variacion"), pct.alias("pct_variacion"),
        kpi_arrow(pct).alias("kpi"), kpi_color(pct).alias("kpi_color"),
    )


def prior_full_year(m: Marts) -> DataFrame:
    """Same month a year before (per month) and the whole previous year (per year)."""
    ms = monthly_sales(m)
    by_month = calendar_months(m).join(
        ms.select((F.col("anio") + 1).alias("anio"), "mes", F.col("ventas").alias("v")),
        ["anio", "mes"],
    )
    yearly = ms.groupBy((F.col("anio") + 1).alias("anio")).agg(F.sum("ventas").alias("v"))
    by_year = calendar_years(m).join(yearly, "anio").withColumn("mes", F.lit(None).cast("int"))
    out = by_month.unionByName(by_year.select("anio", "mes", "v"))
    return out.where(F.col("v").isNotNull()).select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("v").alias("ventas_anio_previo"),
    )


def month_axis_year_curves(m: Marts) -> DataFrame:
    """Sales of each calendar year and the year before on the month axis."""
    ms = monthly_sales(m)
    cur = ms.withColumnRenamed("ventas", "total_ventas_eje_mes")
    prev = ms.select((F.col("anio") + 1).alias("anio"), "mes",
                     F.col("ventas").alias("ventas_previo_eje_mes"))
    j = cur.join(prev, ["anio", "mes"], "full_outer")
    axis = m.dim_tiempo.select("mes").distinct()
    j = j.join(calendar_years(m), "anio", "left_semi").join(axis, "mes", "left_semi")
    return j.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("total_ventas_eje_mes").alias("total_ventas_eje_mes"),
        money("ventas_previo_eje_mes").alias("ventas_previo_eje_mes"),
    )


def day_axis_month_curves(m: Marts) -> DataFrame:
    """Daily sales of each calendar month and of the month before, on days 1-31."""
    d = daily_sales(m).select(month_index("anio", "mes").alias("i"), "dia", "ventas")
    cur = d.withColumnRenamed("ventas", "total_ventas_eje_dia")
    prev = d.select((F.col("i") + 1).alias("i"), "dia",
                    F.col("ventas").alias("venta_mes_anterior_eje_dia"))
    j = cur.join(prev, ["i", "dia"], "full_outer")
    cal = calendar_months(m).withColumn("i", month_index("anio", "mes"))
    j = j.join(cal, "i")
    return j.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"), F.col("dia").cast("int"),
        money("total_ventas_eje_dia").alias("total_ventas_eje_dia"),
        money("venta_mes_anterior_eje_dia").alias("venta_mes_anterior_eje_dia"),
    )


def kpi_titles(m: Marts) -> DataFrame:
    """Titles naming the current and previous year and month of the last sale date."""
    last = m.fact_ventas.agg(F.max("tiempo_key").alias("tiempo_key"))
    d = last.select(key_date().alias("d"))
    prev = F.add_months("d", -1)
    return d.select(
        F.concat(F.year("d").cast("string"), F.lit(" VS "), (F.year("d") - 1).cast("string"))
        .alias("titulo_anual"),
        F.concat(
            spanish_month(F.month("d")), F.lit(" "), F.year("d").cast("string"), F.lit(" VS "),
            spanish_month(F.month(prev)), F.lit(" "), F.year(prev).cast("string"),
        ).alias("titulo_mensual"),
    )
