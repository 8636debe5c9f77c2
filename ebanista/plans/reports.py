"""Report datasets: the tables behind the seven report pages.

Every page dataset is in long form ``(visual, grupo, medida, valor)`` so that
one table holds all the visuals of a page.  Page filters (year, month) are
applied to each fact through its own date key, which Catalyst turns into a
simple range filter on the fact scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebanista.functions.columns import (
    SALE_TYPE_NAMES, blank_sub, code_name, div, kpi_arrow, kpi_color, money, month_index,
)
from ebanista.plans import measures as M
from ebanista.plans import periods as P
from ebanista.plans.marts import DESTINATION_NAMES, Marts, key_date, key_month, key_year
from ebanista.plans.semantic import to_long


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def in_month(df: DataFrame, anio: int, mes: int) -> DataFrame:
    """Rows of a fact dated in one month (a range on the integer date key)."""
    lo = anio * 10000 + mes * 100
    return df.where((F.col("tiempo_key") > lo) & (F.col("tiempo_key") < lo + 100))


def in_year(df: DataFrame, anio: int) -> DataFrame:
    return df.where((F.col("tiempo_key") > anio * 10000) & (F.col("tiempo_key") < (anio + 1) * 10000))


def joined_label(*cols: Column) -> Column:
    """Displayed label of a table row: parts joined by '|', a missing part empty."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat(*parts)


# ---------------------------------------------------------------- executive

def sales_card_values(fv: DataFrame) -> DataFrame:
    return fv.agg(
        F.sum("subtotal").alias("total_ventas"), F.sum("cantidad").alias("total_unidades"),
        F.sum("margen_bruto").alias("margen_bruto"),
    ).withColumn("pct_margen", div("margen_bruto", "total_ventas"))


def executive_summary(m: Marts, anio: int, mes: int) -> DataFrame:
    fv = in_month(m.fact_ventas, anio, mes)
    fp = in_month(m.fact_produccion, anio, mes)
    fg = in_month(m.fact_gastos, anio, mes)
    cards = [
        to_long(sales_card_values(fv), "tarjetas", None,
                ["total_ventas", "total_unidades", "margen_bruto", "pct_margen"]),
        to_long(fp.agg(F.sum("costo_total").alias("costo_produccion")), "tarjetas", None,
                ["costo_produccion"]),
        to_long(fg.agg(F.sum("monto").alias("total_gastos")), "tarjetas", None, ["total_gastos"]),
    ]
    per_product = fv.groupBy("producto_id").agg(F.sum("subtotal").alias("v")).join(
        m.dim_producto.select("producto_id", "nombre"), "producto_id", "left"
    ).groupBy("nombre").agg(F.sum("v").alias("total_ventas"))
    per_type = fv.groupBy("tipo_venta_id").agg(F.sum("subtotal").alias("v")).groupBy(
        code_name("tipo_venta_id", SALE_TYPE_NAMES).alias("tipo")).agg(F.sum("v").alias("total_ventas"))
    per_day = fv.groupBy("tiempo_key").agg(F.sum("subtotal").alias("total_ventas")).withColumn(
        "dia", F.date_format(key_date(), "yyyy-MM-dd"))
    per_customer = fv.groupBy("cliente_id").agg(
        F.sum("subtotal").alias("v"), F.sum("cantidad").alias("u"), F.sum("margen_bruto").alias("mg"),
    ).join(m.dim_cliente.select("cliente_id", "nombre", "tipo_cliente"), "cliente_id", "left")
    customers = per_customer.groupBy(
        joined_label(F.col("nombre"), F.col("tipo_cliente")).alias("cliente")
    ).agg(F.sum("v").alias("total_ventas"), F.sum("u").alias("total_unidades"),
          F.sum("mg").alias("mg")).withColumn("pct_margen", div("mg", "total_ventas"))
    return _union(cards + [
        to_long(per_product, "ventas_por_producto", F.col("nombre"), ["total_ventas"]),
        to_long(per_type, "ventas_por_tipo_venta", F.col("tipo"), ["total_ventas"]),
        to_long(per_day, "ventas_por_dia", F.col("dia"), ["total_ventas"]),
        to_long(customers, "clientes", F.col("cliente"),
                ["total_ventas", "total_unidades", "pct_margen"]),
    ])


# ---------------------------------------------------------------- production

def production_report(m: Marts) -> DataFrame:
    fp = m.fact_produccion
    cards = fp.agg(
        F.sum("cantidad_producida").alias("unidades_producidas"),
        F.count_distinct("orden_id_oltp").alias("ordenes_completadas"),
        F.sum("costo_total").alias("costo_produccion"),
    ).withColumn("costo_unitario_real", div("costo_produccion", "unidades_producidas"))
    overall = M.production_real_margin(m).where(F.col("anio").isNull()).select("margen_real")
    names = m.dim_producto.select("producto_id", "nombre")
    per_product = fp.groupBy("producto_id").agg(
        F.sum("cantidad_producida").alias("u"), F.sum("costo_total").alias("c"),
    ).join(names, "producto_id", "left").groupBy("nombre").agg(
        F.sum("u").alias("unidades_producidas"), F.sum("c").alias("costo_produccion"))
    dest = code_name("destino_id", DESTINATION_NAMES)
    per_pd = fp.groupBy("producto_id", "destino_id").agg(
        F.sum("cantidad_producida").alias("u"), F.sum("costo_materia_prima").alias("mp"),
        F.sum("costo_total").alias("c"),
    ).join(names, "producto_id", "left").groupBy(
        joined_label(F.col("nombre"), dest).alias("grupo")
    ).agg(F.sum("u").alias("unidades_producidas"), F.sum("mp").alias("costo_materia_prima"),
          F.sum("c").alias("costo_produccion")).withColumn(
        "costo_unitario_real", div("costo_produccion", "unidades_producidas"))
    return _union([
        to_long(cards, "tarjetas", None,
                ["unidades_producidas", "ordenes_completadas", "costo_produccion", "costo_unitario_real"]),
        to_long(overall, "tarjetas", None, ["margen_real"]),
        to_long(per_product, "por_producto", F.col("nombre"), ["unidades_producidas", "costo_produccion"]),
        to_long(per_pd, "producto_destino", F.col("grupo"),
                ["unidades_producidas", "costo_materia_prima", "costo_produccion", "costo_unitario_real"]),
    ])


# ---------------------------------------------------------------- inventory

def _flows(df: DataFrame, keys: list) -> DataFrame:
    t = F.col("tipo_movimiento")
    return df.groupBy(*keys).agg(
        F.sum(F.when(t == "entrada", F.col("cantidad"))).alias("entradas"),
        F.sum(F.when(t == "salida", F.col("cantidad"))).alias("salidas"),
        F.sum(F.when(t == "entrada", F.col("total_valor"))).alias("compras"),
    )


def _drop_all_null_groups(long_df: DataFrame) -> DataFrame:
    """Keep a group's rows when at least one of its measures has a value."""
    per_group = Window.partitionBy("visual", "grupo")
    counted = long_df.withColumn("__n", F.count("valor").over(per_group))
    return counted.where(F.col("__n") > 0).drop("__n")


def inventory_report(m: Marts, anio: int, mes: int) -> DataFrame:
    fi = in_month(m.fact_inventario, anio, mes)
    cards = _flows(fi, []).select(
        "entradas", "salidas", "compras",
        div("entradas", "salidas").alias("ratio"),
        div(blank_sub("entradas", "salidas"), F.col("salidas").cast("double") / 30).alias("dias_inventario"),
    )
    below = M.materials_below_stock(m).where((F.col("anio") == anio) & (F.col("mes") == mes))
    mats = m.dim_material.select("material_id", "nombre", "unidad_abreviatura")
    per_mat = _flows(fi, ["material_id"]).join(mats, "material_id", "left")
    by_name = per_mat.groupBy("nombre").agg(F.sum("entradas").alias("entradas"))
    table = per_mat.groupBy(joined_label(F.col("nombre"), F.col("unidad_abreviatura")).alias("g")).agg(
        F.sum("entradas").alias("entradas"), F.sum("salidas").alias("salidas"),
        F.sum("compras").alias("compras"))
    month_purchases = _flows(fi, []).select("compras")
    types = fi.select("tipo_movimiento").distinct()
    by_type = M.scalar_join(types, month_purchases)
    per_month = _flows(in_year(m.fact_inventario, anio), [key_month().alias("mes")])
    long_parts = [
        to_long(cards, "tarjetas", None, ["entradas", "salidas", "compras", "ratio"], True),
        to_long(below, "tarjetas", None, ["materiales_bajo_stock"], True),
        to_long(cards, "tarjetas", None, ["dias_inventario"], True),
        to_long(by_name, "entradas_por_material", F.col("nombre"), ["entradas"], True),
        to_long(by_type, "compras_por_tipo", F.col("tipo_movimiento"), ["compras"], True),
        to_long(table, "materiales", F.col("g"), ["entradas", "salidas", "compras"], True),
        to_long(per_month, "por_mes", F.col("mes").cast("string"), ["entradas", "salidas"], True),
    ]
    return _drop_all_null_groups(_union(long_parts))


# ---------------------------------------------------------------- expenses

def expense_report(m: Marts, anio: int, mes: int) -> DataFrame:
    g = in_month(M.expenses_with_type(m), anio, mes)
    sums = M.expense_sums(g, [])
    sales = in_month(m.fact_ventas, anio, mes).agg(F.sum("subtotal").alias("total_ventas"))
    cards = M.scalar_join(sums, sales).withColumn(
        "gastos_pct_ventas", div("total_gastos", "total_ventas"))
    by_type = g.groupBy("tipo_gasto").agg(F.sum("monto").alias("total_gastos"))
    return _union([
        to_long(cards, "tarjetas", None,
                ["total_gastos", "gastos_fijos", "gastos_variables", "gastos_pct_ventas"]),
        to_long(by_type, "gastos_por_tipo", F.col("tipo_gasto"), ["total_gastos"]),
    ])


# ---------------------------------------------------------------- comparisons

def matrix_long(m: Marts) -> DataFrame:
    cells = M.month_year_matrix(m)
    return to_long(cells, "matriz", joined_label(F.col("anio"), F.col("mes")), ["total_ventas"])


def year_cards(m: Marts, anio: int) -> DataFrame:
    ms = M.monthly_sales(m)
    yoy = P.prior_year_same_period(m).where(F.col("anio") == anio)
    months = M.calendar_months(m).where(F.col("anio") == anio).withColumn(
        "i", month_index("anio", "mes") - 1)
    prev = ms.select(month_index("anio", "mes").alias("i"), "ventas")
    prev_month = months.join(prev, "i").agg(F.sum("ventas").alias("venta_mes_anterior"))
    full = ms.where(F.col("anio") == anio - 1).agg(F.sum("ventas").alias("ventas_anio_previo_completo"))
    return _union([
        to_long(yoy, "tarjetas", None, ["total_ventas", "ventas_anio_previo"]),
        to_long(prev_month, "tarjetas", None, ["venta_mes_anterior"]),
        to_long(full, "tarjetas", None, ["ventas_anio_previo_completo"]),
    ])


def year_comparison(m: Marts, anio: int) -> DataFrame:
    ms = M.monthly_sales(m)
    months = M.calendar_months(m).where(F.col("anio") == anio)
    kpi = months.join(ms.withColumnRenamed("ventas", "total_ventas"), ["anio", "mes"], "left").join(
        ms.select((F.col("anio") + 1).alias("anio"), "mes", F.col("ventas").alias("ventas_anio_previo")),
        ["anio", "mes"], "left")
    curves = P.month_axis_year_curves(m).where(F.col("anio") == anio)
    return _union([
        year_cards(m, anio),
        to_long(kpi, "kpi_mes", F.col("mes").cast("string"), ["total_ventas", "ventas_anio_previo"]),
        to_long(curves, "curvas", F.col("mes").cast("string"),
                ["total_ventas_eje_mes", "ventas_previo_eje_mes"]),
        matrix_long(m),
    ])


def year_month_comparison(m: Marts, anio: int, mes: int) -> DataFrame:
    """Annual and monthly comparison page for one year and month.

    The gauge (target, prior-year same period, sales) and the yearly KPI
    ignore the month filter; the month cards and the day curves use it; the
    matrix ignores both filters.
    """
    yoy = P.prior_year_same_period(m).where(F.col("anio") == anio)
    gauge = to_long(yoy, "medidor", None, ["meta", "ventas_anio_previo", "total_ventas"])
    pm = P.prior_month_comparison(m).where((F.col("anio") == anio) & (F.col("mes") == mes))
    month_cards = to_long(pm, "tarjetas_mes", None,
                          ["total_ventas", "venta_mes_anterior", "variacion", "pct_variacion"])
    days = P.day_axis_month_curves(m).where((F.col("anio") == anio) & (F.col("mes") == mes))
    day_curves = to_long(days, "curvas_dia", F.col("dia").cast("string"),
                         ["total_ventas_eje_dia", "venta_mes_anterior_eje_dia"])
    return _union([year_comparison(m, anio), gauge, month_cards, day_curves])


def kpi_table(m: Marts, anio: int) -> DataFrame:
    """Year-over-year KPI rows for the year and for each product name."""
    yoy = P.prior_year_same_period(m).where(F.col("anio") == anio).select(
        F.lit("anio").alias("vista"), F.col("anio").cast("string").alias("grupo"),
        "total_ventas", "ventas_anio_previo", "variacion", "pct_variacion", "kpi", "kpi_color")
    months = M.calendar_months(m).where(F.col("anio") == anio).select("mes")
    names = m.dim_producto.select("producto_id", "nombre")
    fv = m.fact_ventas.withColumn("anio", key_year()).withColumn("mes", key_month())
    cur = fv.where(F.col("anio") == anio).groupBy("producto_id").agg(F.sum("subtotal").alias("c"))
    prev = fv.where(F.col("anio") == anio - 1).join(months, "mes", "left_semi").groupBy(
        "producto_id").agg(F.sum("subtotal").alias("p"))
    per_prod = cur.join(prev, "producto_id", "full_outer").join(names, "producto_id").groupBy(
        "nombre").agg(F.sum("c").alias("total_ventas"), F.sum("p").alias("ventas_anio_previo"))
    var = blank_sub("total_ventas", "ventas_anio_previo")
    pct = div(var, "ventas_anio_previo")
    prods = per_prod.select(
        F.lit("producto").alias("vista"), F.col("nombre").alias("grupo"),
        money("total_ventas").alias("total_ventas"),
        money("ventas_anio_previo").alias("ventas_anio_previo"),
        money(var).alias("variacion"), pct.alias("pct_variacion"),
        kpi_arrow(pct).alias("kpi"), kpi_color(pct).alias("kpi_color"))
    return yoy.unionByName(prods)


def kpi_table_long(m: Marts, anio: int) -> DataFrame:
    k = kpi_table(m, anio)
    return to_long(k, "tabla_kpi", joined_label(F.col("vista"), F.col("grupo")),
                   ["total_ventas", "ventas_anio_previo", "variacion", "pct_variacion"])


def report_refresh(m: Marts, anio: int, mes: int) -> dict[str, DataFrame]:
    """Every page dataset for one year and month, by page name."""
    return {
        "resumen_ejecutivo": executive_summary(m, anio, mes),
        "produccion": production_report(m),
        "inventario": inventory_report(m, anio, mes),
        "gastos_operativos": expense_report(m, anio, mes),
        "comparativo_anual_mensual": year_month_comparison(m, anio, mes),
        "tabla_kpi": kpi_table_long(m, anio),
        "comparativo_anual": year_comparison(m, anio),
    }
