"""Measures over the warehouse facts.

Each measure is an aggregate of one fact, evaluated for a grouping.  Facts are
reduced to the grouping first and only then joined with each other or with
dimension attributes, so a join never multiplies fact rows and a hot key
(the walk-in customer, the best-selling product) is combined map-side before
any shuffle.

Empty sums are null; ``div`` and ``blank_sub`` give the null rules of ratios
and differences (see ``ebanista.functions.columns``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.functions.columns import (
    blank_add, blank_sub, div, english_month, money, month_index,
)
from ebanista.plans.marts import Marts, key_day, key_month, key_year

D18_2 = T.DecimalType(18, 2)
ENTRADA, SALIDA = "entrada", "salida"


def with_period(fact: DataFrame) -> DataFrame:
    """Add ``anio`` and ``mes`` from the fact's date key (no calendar join)."""
    return fact.withColumn("anio", key_year()).withColumn("mes", key_month())


def calendar_months(m: Marts) -> DataFrame:
    """Distinct (anio, mes) of the calendar dimension."""
    return m.dim_tiempo.select("anio", "mes").distinct()


def calendar_years(m: Marts) -> DataFrame:
    return m.dim_tiempo.select("anio").distinct()


def scalar_join(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Each column becomes a scalar subquery (computed once, no join); Spark
    merges subqueries over the same aggregate into one.
    """
    for c in scalar.columns:
        df = df.withColumn(c, scalar.select(c).scalar())
    return df


# ---------------------------------------------------------------- sales

def monthly_sales(m: Marts) -> DataFrame:
    """Sales per (anio, mes): the building block of the period comparisons."""
    return with_period(m.fact_ventas).groupBy("anio", "mes").agg(
        F.sum("subtotal").alias("ventas")
    )


def monthly_margin_by_customer_type(m: Marts) -> DataFrame:
    """Revenue, gross margin and margin ratio per month and customer type."""
    per_customer = (
        with_period(m.fact_ventas)
        .groupBy("anio", "mes", "cliente_id")
        .agg(F.sum("subtotal").alias("ventas"), F.sum("margen_bruto").alias("margen"))
    )
    types = m.dim_cliente.select("cliente_id", "tipo_cliente")
    joined = per_customer.join(types, "cliente_id", "left")
    out = joined.groupBy("anio", "mes", "tipo_cliente").agg(
        F.sum("ventas").alias("total_ventas"), F.sum("margen").alias("margen_bruto")
    )
    return out.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"), "tipo_cliente",
        money("total_ventas").alias("total_ventas"),
        money("margen_bruto").alias("margen_bruto"),
        div("margen_bruto", "total_ventas").alias("pct_margen"),
    )


def sales_measures_by_month(m: Marts) -> DataFrame:
    """Revenue, units, margin, margin ratio, cost of sales and average ticket per month."""
    agg = with_period(m.fact_ventas).groupBy("anio", "mes").agg(
        F.sum("subtotal").alias("total_ventas"),
        F.sum("cantidad").alias("total_unidades"),
        F.sum("margen_bruto").alias("margen_bruto"),
        F.sum("costo_total").alias("costo_ventas"),
        F.count_distinct("venta_id_oltp").alias("ventas"),
    )
    return agg.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("total_ventas").alias("total_ventas"),
        F.col("total_unidades").cast("long"),
        money("margen_bruto").alias("margen_bruto"),
        div("margen_bruto", "total_ventas").alias("pct_margen"),
        money("costo_ventas").alias("costo_ventas"),
        div("total_ventas", "ventas").alias("ticket_promedio"),
    )


def approx_ticket_by_month(m: Marts, rsd: float = 0.004) -> DataFrame:
    """Average ticket per month with a HyperLogLog++ count of distinct sales.

    The sketch has a fixed size per group (about 2^17 registers at the
    default error), so the aggregate stays map-side mergeable and bounded at
    any volume.
    """
    agg = with_period(m.fact_ventas).groupBy("anio", "mes").agg(
        F.sum("subtotal").alias("total_ventas"),
        F.approx_count_distinct("venta_id_oltp", rsd).alias("ventas_aprox"),
    )
    return agg.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("total_ventas").alias("total_ventas"),
        F.col("ventas_aprox").cast("long"),
        div("total_ventas", "ventas_aprox").alias("ticket_promedio"),
    )


def customer_drill(m: Marts) -> DataFrame:
    """Sales, units and margin ratio by customer type, then customer name, with subtotals."""
    per_customer = m.fact_ventas.groupBy("cliente_id").agg(
        F.sum("subtotal").alias("v"), F.sum("cantidad").alias("u"),
        F.sum("margen_bruto").alias("mg"),
    )
    named = per_customer.join(
        m.dim_cliente.select("cliente_id", "tipo_cliente", F.col("nombre").alias("cliente")),
        "cliente_id", "left",
    )
    r = named.rollup("tipo_cliente", "cliente").agg(
        F.sum("v").alias("total_ventas"), F.sum("u").alias("total_unidades"),
        F.sum("mg").alias("mg"), F.grouping_id().alias("gid"),
    )
    return r.select(
        F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int").alias("nivel"),
        "tipo_cliente", "cliente",
        money("total_ventas").alias("total_ventas"),
        F.col("total_unidades").cast("long"),
        div("mg", "total_ventas").alias("pct_margen"),
    )


def date_drill(m: Marts) -> DataFrame:
    """Sales, units and average ticket along year > quarter > month > day.

    A sale has one date, so distinct sales per day add up exactly to any
    coarser level: the rollup runs over one row per day, not per line.
    """
    daily = m.fact_ventas.groupBy("tiempo_key").agg(
        F.sum("subtotal").alias("v"), F.sum("cantidad").alias("u"),
        F.count_distinct("venta_id_oltp").alias("n"),
    )
    d = daily.select(
        key_year().alias("anio"), F.quarter(F.make_date(key_year(), key_month(), key_day()))
        .cast("int").alias("trimestre"), key_month().alias("mes"), key_day().alias("dia"),
        "v", "u", "n",
    )
    r = d.rollup("anio", "trimestre", "mes", "dia").agg(
        F.sum("v").alias("total_ventas"), F.sum("u").alias("total_unidades"),
        F.sum("n").alias("n"), F.grouping_id().alias("gid"),
    )
    nivel = (F.when(F.col("gid") == 0, 4).when(F.col("gid") == 1, 3).when(F.col("gid") == 3, 2)
             .when(F.col("gid") == 7, 1).otherwise(0))
    return r.select(
        nivel.cast("int").alias("nivel"),
        F.col("anio").cast("int"), F.col("trimestre").cast("int"),
        F.col("mes").cast("int"), F.col("dia").cast("int"),
        money("total_ventas").alias("total_ventas"),
        F.col("total_unidades").cast("long"),
        F.when(F.col("n") == 0, F.lit(0.0))
        .otherwise(F.col("total_ventas").cast("double") / F.col("n")).alias("ticket_promedio"),
    )


def month_year_matrix(m: Marts) -> DataFrame:
    """Month-by-year cross-tab of sales with row, column and grand totals."""
    c = monthly_sales(m).cube("anio", "mes").agg(F.sum("ventas").alias("total_ventas"))
    return c.where(F.col("total_ventas").isNotNull()).select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        F.when(F.col("mes").isNotNull(), english_month("mes")).alias("mes_nombre"),
        money("total_ventas").alias("total_ventas"),
    )


def month_year_pivot(m: Marts) -> DataFrame:
    """The same cross-tab as a pivot: one row per month, one column per year."""
    ms = monthly_sales(m)
    return ms.groupBy("mes").pivot("anio").agg(F.sum("ventas")).orderBy("mes")


# ---------------------------------------------------------------- production

def production_measures(m: Marts) -> DataFrame:
    agg = m.fact_produccion.groupBy("producto_id", "destino_id").agg(
        F.sum("cantidad_producida").alias("unidades_producidas"),
        F.sum("costo_materia_prima").alias("costo_materia_prima"),
        F.sum("costo_total").alias("costo_produccion"),
        F.count_distinct("orden_id_oltp").alias("ordenes_completadas"),
    )
    return agg.select(
        "producto_id", "destino_id",
        F.col("unidades_producidas").cast("long"),
        money("costo_materia_prima").alias("costo_materia_prima"),
        money("costo_produccion").alias("costo_produccion"),
        div("costo_produccion", "unidades_producidas").alias("costo_unitario_real"),
        F.col("ordenes_completadas").cast("long"),
    )


def mean_retail_price(m: Marts) -> DataFrame:
    """Plain mean retail price over all products, produced or not (one row)."""
    return m.dim_producto.agg(F.avg(F.col("precio_venta_retail").cast("double")).alias("precio_promedio"))


def production_real_margin(m: Marts) -> DataFrame:
    f = m.fact_produccion.withColumn("anio", key_year())
    r = f.rollup("anio").agg(
        F.sum("costo_total").alias("c"), F.sum("cantidad_producida").alias("u"),
    )
    r = scalar_join(r, mean_retail_price(m))
    cur = div("c", "u")
    return r.select(
        F.col("anio").cast("int"), "precio_promedio",
        cur.alias("costo_unitario_real"),
        div(F.col("precio_promedio") - cur, F.col("precio_promedio")).alias("margen_real"),
    )


def products_below_reorder(m: Marts) -> DataFrame:
    """Per calendar month, products whose units produced − sold in the month are < 10.

    A product without activity in a month counts (0 < 10), so the count is
    all products minus the active ones at 10 or more: no product × month grid
    is built.
    """
    prods = m.dim_producto.select("producto_id")
    made = with_period(m.fact_produccion).select(
        "anio", "mes", "producto_id", F.col("cantidad_producida").alias("d"))
    sold = with_period(m.fact_ventas).select(
        "anio", "mes", "producto_id", (-F.col("cantidad")).alias("d"))
    net = made.unionByName(sold).join(prods, "producto_id", "left_semi").groupBy(
        "anio", "mes", "producto_id").agg(F.sum("d").alias("net"))
    ok = net.where(F.col("net") >= 10).groupBy("anio", "mes").agg(F.count(F.lit(1)).alias("ok"))
    total = prods.agg(F.count(F.lit(1)).alias("n"))
    out = scalar_join(calendar_months(m).join(ok, ["anio", "mes"], "left"), total)
    return out.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        (F.col("n") - F.coalesce("ok", F.lit(0))).cast("long").alias("productos_bajo_reorden"),
    )


def stock_vs_reorder_point(m: Marts) -> DataFrame:
    """Per product with activity and calendar year: (produced that year − sold ever) / 10.

    The output is one row per (product, year) by definition.  The calendar
    years (a handful, bounded by the calendar) come as one scalar list that
    each active product explodes, so no join pairs the two sides.
    """
    made = m.fact_produccion.withColumn("anio", key_year()).groupBy("producto_id", "anio").agg(
        F.sum("cantidad_producida").alias("producido"))
    sold = m.fact_ventas.groupBy("producto_id").agg(F.sum("cantidad").alias("vendido"))
    active = made.select("producto_id").union(sold.select("producto_id")).distinct()
    years = calendar_years(m).agg(F.collect_list("anio").alias("anios"))
    grid = active.withColumn("anio", F.explode(years.select("anios").scalar()))
    out = grid.join(made, ["producto_id", "anio"], "left").join(sold, "producto_id", "left")
    p = F.coalesce("producido", F.lit(0)).cast("long")
    v = F.coalesce("vendido", F.lit(0)).cast("long")
    return out.select(
        "producto_id", F.col("anio").cast("int"), p.alias("producido"), v.alias("vendido"),
        ((p - v).cast("double") / 10).alias("valor"),
    )


# ---------------------------------------------------------------- inventory

def monthly_material_flows(fact: DataFrame, keys: list[str]) -> DataFrame:
    t = F.col("tipo_movimiento")
    return fact.groupBy(*keys).agg(
        F.sum(F.when(t == ENTRADA, F.col("cantidad"))).alias("entradas"),
        F.sum(F.when(t == SALIDA, F.col("cantidad"))).alias("salidas"),
        F.sum(F.when(t == ENTRADA, F.col("total_valor"))).alias("compras"),
        F.count(F.when(t == ENTRADA, 1)).alias("n_entradas"),
    )


def flow_ratios(df: DataFrame) -> DataFrame:
    e, s = F.col("entradas"), F.col("salidas")
    net = blank_sub(e, s)
    # A month with entrada rows whose values are all null still has a (null) sum.
    compras = F.when(F.col("n_entradas") > 0, F.col("compras"))
    return df.select(
        *[c for c in df.columns if c not in ("entradas", "salidas", "compras", "n_entradas")],
        money(e).alias("entradas"), money(s).alias("salidas"), money(compras).alias("compras"),
        div(e, s).alias("ratio"),
        div(net, s.cast("double") / 30).alias("dias_inventario"),
        div(s, blank_add(e, net).cast("double") / 2).alias("rotacion"),
    )


def material_flow_measures(m: Marts) -> DataFrame:
    flows = monthly_material_flows(with_period(m.fact_inventario), ["anio", "mes"])
    out = flow_ratios(flows)
    return out.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        "entradas", "salidas", "compras", "ratio", "dias_inventario", "rotacion",
    )


def material_net_by_month(m: Marts) -> DataFrame:
    """Net movement per (anio, mes, material): entradas minus every other row."""
    f = with_period(m.fact_inventario)
    signed = F.when(F.col("tipo_movimiento") == ENTRADA, F.col("cantidad")).otherwise(-F.col("cantidad"))
    return f.groupBy("anio", "mes", "material_id").agg(F.sum(signed).alias("net"))


def materials_below_stock(m: Marts) -> DataFrame:
    """Per calendar month, materials whose net movement is below their minimum stock.

    Materials without movements in a month have net 0, so they count when
    their minimum is above 0; the count is assembled from the materials that
    moved plus that constant, with no material × month grid.
    """
    mats = m.dim_material.select("material_id", "stock_minimo")
    net = material_net_by_month(m).join(mats, "material_id")
    per_month = net.groupBy("anio", "mes").agg(
        F.count(F.when(F.col("net") < F.col("stock_minimo"), 1)).alias("below_moved"),
        F.count(F.when(F.col("stock_minimo") > 0, 1)).alias("idle_below_moved"),
    )
    idle = mats.agg(F.count(F.when(F.col("stock_minimo") > 0, 1)).alias("idle_below"))
    out = scalar_join(calendar_months(m).join(per_month, ["anio", "mes"], "left"), idle)
    count = (F.coalesce("below_moved", F.lit(0)) + F.col("idle_below")
             - F.coalesce("idle_below_moved", F.lit(0)))
    return out.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        count.cast("long").alias("materiales_bajo_stock"),
    )


# ---------------------------------------------------------------- expenses

def expenses_with_type(m: Marts) -> DataFrame:
    return with_period(m.fact_gastos.drop("anio", "mes")).join(
        m.dim_categoria_gasto.select("categoria_id", "tipo_gasto"), "categoria_id", "left"
    )


def expense_sums(g: DataFrame, keys: list[str]) -> DataFrame:
    t = F.col("tipo_gasto")
    return g.groupBy(*keys).agg(
        F.sum("monto").alias("total_gastos"),
        F.sum(F.when(t == "fijo", F.col("monto"))).alias("gastos_fijos"),
        F.sum(F.when(t == "variable", F.col("monto"))).alias("gastos_variables"),
    )


def expense_measures_by_month(m: Marts) -> DataFrame:
    g = expense_sums(expenses_with_type(m), ["anio", "mes"])
    s = monthly_sales(m).withColumnRenamed("ventas", "total_ventas")
    j = g.join(s, ["anio", "mes"], "full_outer")
    return j.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        money("total_gastos").alias("total_gastos"),
        money("gastos_fijos").alias("gastos_fijos"),
        money("gastos_variables").alias("gastos_variables"),
        money("total_ventas").alias("total_ventas"),
        div("total_gastos", "total_ventas").alias("gastos_pct_ventas"),
    )


def month_over_month_change(m: Marts) -> DataFrame:
    """Sales and expenses of an anchor month against the month before.

    For each calendar year, and once for the whole calendar (anio null), the
    anchor year and anchor month are the greatest year and the greatest month
    of the selected dates, taken separately.
    """
    t = m.dim_tiempo
    per_year = t.groupBy("anio").agg(F.max("mes").alias("mes_ancla")).withColumn(
        "anio_ancla", F.col("anio"))
    overall = t.agg(F.max("anio").alias("anio_ancla"), F.max("mes").alias("mes_ancla")).withColumn(
        "anio", F.lit(None).cast("int"))
    anchors = per_year.unionByName(overall)
    anchors = anchors.withColumn("idx", month_index("anio_ancla", "mes_ancla"))
    sales = monthly_sales(m).select(month_index("anio", "mes").alias("i"), "ventas")
    spend = with_period(m.fact_gastos.drop("anio", "mes")).groupBy("anio", "mes").agg(
        F.sum("monto").alias("gastos")).select(month_index("anio", "mes").alias("i"), "gastos")
    cur_s = sales.select(F.col("i").alias("idx"), F.col("ventas").alias("ventas_act"))
    prev_s = sales.select((F.col("i") + 1).alias("idx"), F.col("ventas").alias("ventas_ant"))
    cur_g = spend.select(F.col("i").alias("idx"), F.col("gastos").alias("gastos_act"))
    prev_g = spend.select((F.col("i") + 1).alias("idx"), F.col("gastos").alias("gastos_ant"))
    j = anchors
    for side in (cur_s, prev_s, cur_g, prev_g):
        j = j.join(side, "idx", "left")
    return j.select(
        F.col("anio").cast("int"), F.col("anio_ancla").cast("int"), F.col("mes_ancla").cast("int"),
        money("ventas_act").alias("ventas_act"), money("ventas_ant").alias("ventas_ant"),
        div(blank_sub("ventas_act", "ventas_ant"), "ventas_ant").alias("var_ventas"),
        money("gastos_act").alias("gastos_act"), money("gastos_ant").alias("gastos_ant"),
        div(blank_sub("gastos_act", "gastos_ant"), "gastos_ant").alias("var_gastos"),
    )
