"""Scorecards: measures of several facts side by side, with sales limited by a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.functions.columns import CREDIT_SALE, CUSTOMER_TYPE_NAMES
from ebanista.plans.marts import Marts
from ebanista.plans.measures import calendar_months, calendar_years
from ebanista.plans.semantic import BELOW_REORDER, summarize

WHOLESALE = CUSTOMER_TYPE_NAMES[2]


def wholesale_products(m: Marts) -> DataFrame:
    """Growth of wholesale sales, real margin and stock position of each product and year.

    The filter reaches sales only; production keeps all its rows.
    """
    # The years of the calendar are few, so each product takes them as one list.
    years = calendar_years(m).agg(F.collect_list(F.col("anio").cast("int")).alias("anios"))
    groups = m.dim_producto.select(
        F.col("producto_id").alias("dim_producto__producto_id"),
        F.explode(years.select("anios").scalar()).alias("dim_tiempo__anio"))
    card = summarize(
        m, ["total_ventas", "ventas_anio_previo", "pct_variacion_anual", "costo_unitario_real", "margen_real", "stock_vs_reorden"],
        ["dim_producto.producto_id", "dim_tiempo.anio"], {"dim_cliente.tipo_cliente": [WHOLESALE]}, groups)
    return card.withColumnsRenamed({
        "dim_producto__producto_id": "producto_id", "dim_tiempo__anio": "anio", "pct_variacion_anual": "pct_variacion"})


def credit_sales(m: Marts) -> DataFrame:
    """Credit sales of each customer type and month against earlier ones, with products to make again and expenses.

    Customers of no known type come under a null type.  The filter does not reach production and expenses.
    """
    types = F.array(*[F.lit(name) for name in CUSTOMER_TYPE_NAMES.values()], F.lit(None).cast("string"))
    groups = calendar_months(m).select(
        F.explode(types).alias("dim_cliente__tipo_cliente"), F.col("anio").cast("int").alias("dim_tiempo__anio"),
        F.col("mes").cast("int").alias("dim_tiempo__mes"))
    card = summarize(
        m, ["total_ventas", "venta_mes_anterior", "ventas_anio_previo", "pct_variacion_mensual", BELOW_REORDER, "total_gastos",
            "gastos_pct_ventas"],
        ["dim_cliente.tipo_cliente", "dim_tiempo.anio", "dim_tiempo.mes"], {"fact_ventas.tipo_venta_id": [CREDIT_SALE]}, groups)
    return card.withColumnsRenamed({
        "dim_cliente__tipo_cliente": "tipo_cliente", "dim_tiempo__anio": "anio", "dim_tiempo__mes": "mes",
        "pct_variacion_mensual": "pct_variacion"})
