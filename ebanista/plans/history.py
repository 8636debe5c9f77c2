"""Report pages of every month on record.

A page for one month filters its facts by date.  Here the month is a grouping key instead, so
that one pass over a fact serves the pages of all months.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.functions.columns import SALE_TYPE_NAMES, blank_sub, code_name, div
from ebanista.plans import measures as M
from ebanista.plans.marts import Marts, key_date
from ebanista.plans.reports import joined_label

MONTH = ["anio", "mes"]


def page_rows(page: str, figures: DataFrame, shown: dict[str, list[str]]) -> DataFrame:
    """Long rows of ``figures`` (by month, visual and group): the measures each visual shows, unless null."""
    names = sorted(set(sum(shown.values(), [])))
    values = F.array(*[F.struct(F.lit(n).alias("medida"), F.col(n).cast("double").alias("valor")) for n in names])
    belongs = reduce(or_, [(F.col("visual") == v) & F.col("medida").isin(m) for v, m in shown.items()])
    return figures.select(
        F.lit(page).alias("pagina"), F.col("anio").cast("int"), F.col("mes").cast("int"), "visual", "grupo", F.inline(values),
    ).where(belongs & F.col("valor").isNotNull())


def cards(figures: DataFrame) -> DataFrame:
    return figures.withColumns({"visual": F.lit("tarjetas"), "grupo": F.lit(None).cast("string")})


def executive_history(m: Marts) -> DataFrame:
    """Sales by product, sale type, day and customer of each month, with the cards of the page."""
    keys = {"producto_id": "ventas_por_producto", "tipo_venta_id": "ventas_por_tipo_venta",
            "tiempo_key": "ventas_por_dia", "cliente_id": "clientes"}
    visual = F.lit("tarjetas")
    for key, name in keys.items():
        visual = F.when(F.grouping(key) == 0, name).otherwise(visual)
    sales = M.with_period(m.fact_ventas).where("tiempo_key is not null")
    cuts = sales.groupingSets([MONTH, *[[*MONTH, key] for key in keys]], *MONTH, *keys).agg(
        visual.alias("visual"), F.sum("subtotal").alias("v"), F.sum("cantidad").alias("u"), F.sum("margen_bruto").alias("mg"))
    products = m.dim_producto.select("producto_id", F.col("nombre").alias("producto"))
    customers = m.dim_cliente.select("cliente_id", F.col("nombre").alias("cliente"), "tipo_cliente")
    group = (F.when(F.col("visual") == "ventas_por_producto", F.col("producto"))
             .when(F.col("visual") == "ventas_por_tipo_venta", code_name("tipo_venta_id", SALE_TYPE_NAMES))
             .when(F.col("visual") == "ventas_por_dia", F.date_format(key_date(), "yyyy-MM-dd"))
             .when(F.col("visual") == "clientes", joined_label(F.col("cliente"), F.col("tipo_cliente"))))
    named = cuts.join(products, "producto_id", "left").join(customers, "cliente_id", "left").groupBy(
        *MONTH, "visual", group.alias("grupo")).agg(
        F.sum("v").alias("total_ventas"), F.sum("u").alias("total_unidades"), F.sum("mg").alias("margen_bruto"),
    ).withColumn("pct_margen", div("margen_bruto", "total_ventas"))
    made = M.with_period(m.fact_produccion).groupBy(*MONTH).agg(F.sum("costo_total").alias("costo_produccion"))
    spent = M.with_period(m.fact_gastos.drop(*MONTH)).groupBy(*MONTH).agg(F.sum("monto").alias("total_gastos"))
    page = "executive_summary"
    return page_rows(page, named, {
        "tarjetas": ["total_ventas", "total_unidades", "margen_bruto", "pct_margen"],
        "ventas_por_producto": ["total_ventas"], "ventas_por_tipo_venta": ["total_ventas"], "ventas_por_dia": ["total_ventas"],
        "clientes": ["total_ventas", "total_unidades", "pct_margen"],
    }).unionByName(page_rows(page, cards(made), {"tarjetas": ["costo_produccion"]})).unionByName(
        page_rows(page, cards(spent), {"tarjetas": ["total_gastos"]}))


def inventory_history(m: Marts) -> DataFrame:
    """Material flows of each month: in all, by material, and by month of the same year."""
    kind = F.col("tipo_movimiento")
    flows = M.with_period(m.fact_inventario).where("tiempo_key is not null").groupingSets(
        [MONTH, [*MONTH, "material_id"]], *MONTH, "material_id").agg(
        (F.grouping("material_id") == 1).alias("todo"),
        F.sum(F.when(kind == "entrada", F.col("cantidad"))).alias("entradas"),
        F.sum(F.when(kind == "salida", F.col("cantidad"))).alias("salidas"),
        F.sum(F.when(kind == "entrada", F.col("total_valor"))).alias("compras"),
        F.collect_set(F.struct(kind.alias("tipo"))).alias("tipos"))

    def part(visual: str, group=F.lit(None).cast("string")):
        return F.struct(F.lit(visual).alias("visual"), group.alias("grupo"))

    # A month's total stands on the cards and beside each type of movement; a material's, in two visuals.
    places = F.when(F.col("todo"), F.concat(
        F.array(part("tarjetas")), F.transform("tipos", lambda t: part("compras_por_tipo", t["tipo"])),
    )).otherwise(F.array(part("entradas_por_material", F.col("nombre")),
                         part("materiales", joined_label(F.col("nombre"), F.col("unidad_abreviatura")))))
    materials = m.dim_material.select("material_id", "nombre", "unidad_abreviatura")
    amounts = ["entradas", "salidas", "compras"]
    figures = flows.join(materials, "material_id", "left").select(*MONTH, *amounts, F.inline(places)).groupBy(
        *MONTH, "visual", "grupo").agg(*[F.sum(a).alias(a) for a in amounts])
    figures = figures.withColumn("ratio", div("entradas", "salidas")).withColumn(
        "dias_inventario", div(blank_sub("entradas", "salidas"), F.col("salidas").cast("double") / 30))
    # Choosing a month shows all months of its year side by side.
    beside = flows.where("todo").select("anio", F.col("mes").cast("string").alias("grupo"), "entradas", "salidas").join(
        M.calendar_months(m), "anio").withColumn("visual", F.lit("por_mes"))
    page = "inventory_report"
    return page_rows(page, figures, {
        "tarjetas": [*amounts, "ratio", "dias_inventario"], "entradas_por_material": ["entradas"],
        "compras_por_tipo": ["compras"], "materiales": amounts,
    }).unionByName(page_rows(page, beside, {"por_mes": ["entradas", "salidas"]})).unionByName(
        page_rows(page, cards(M.materials_below_stock(m)), {"tarjetas": ["materiales_bajo_stock"]}))


def expense_history(m: Marts) -> DataFrame:
    """Expenses of each month, in all against its sales and by type."""
    spent = M.expenses_with_type(m).where("tiempo_key is not null")
    totals = M.expense_sums(spent, MONTH).join(M.monthly_sales(m), MONTH, "left").withColumn(
        "gastos_pct_ventas", div("total_gastos", "ventas"))
    by_type = spent.groupBy(*MONTH, F.col("tipo_gasto").alias("grupo")).agg(
        F.sum("monto").alias("total_gastos")).withColumn("visual", F.lit("gastos_por_tipo"))
    page = "expense_report"
    return page_rows(page, cards(totals), {
        "tarjetas": ["total_gastos", "gastos_fijos", "gastos_variables", "gastos_pct_ventas"],
    }).unionByName(page_rows(page, by_type, {"gastos_por_tipo": ["total_gastos"]}))


def report_history(m: Marts) -> DataFrame:
    """The executive, inventory and expense pages of every month in the calendar."""
    return executive_history(m).unionByName(inventory_history(m)).unionByName(expense_history(m)).where("anio is not null")
