"""Operational views: the ready-made queries of the operational database.

Each returns an unsorted DataFrame; the jobs apply the presentation order
(``band_rank`` gives the severity order of stock alerts) at the final output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.functions.columns import (
    CUSTOMER_TYPE_NAMES, SALE_TYPE_NAMES, code_name, money,
)
from ebanista.plans.marts import Marts
from ebanista.plans.staging import Staged

D18_2 = T.DecimalType(18, 2)
D12_2 = T.DecimalType(12, 2)


def sales_detail(st: Staged) -> DataFrame:
    """Sale lines with customer, customer type, sale type and product names."""
    customers = st.cliente.select(
        "cliente_id", F.col("nombre").alias("cliente"),
        code_name("tipo_cliente_id", CUSTOMER_TYPE_NAMES).alias("tipo_cliente"),
    )
    headers = st.venta.select(
        "venta_id", F.col("fecha_venta").alias("fecha"), "cliente_id", "usuario_id",
        code_name("tipo_venta_id", SALE_TYPE_NAMES).alias("tipo_venta"),
    )
    products = st.producto.select("producto_id", F.col("nombre").alias("producto"))
    lines = st.detalle_venta.where(F.col("cantidad") > 0)
    j = (lines.join(headers, "venta_id").join(customers, "cliente_id")
         .join(products, "producto_id")
         .where(F.col("tipo_cliente").isNotNull() & F.col("tipo_venta").isNotNull()))
    return j.select(
        "detalle_venta_id", "venta_id", "fecha", "cliente", "tipo_cliente", "tipo_venta",
        "producto", "cantidad", "precio_unitario",
        F.col("subtotal").cast(D12_2).alias("subtotal"), "usuario_id",
    )


def sales_by_product(st: Staged) -> DataFrame:
    """Units, revenue, plain mean price and standard-cost margin per product sold."""
    headers = st.venta.select("venta_id")
    lines = st.detalle_venta.where(F.col("cantidad") > 0).join(headers, "venta_id", "left_semi")
    agg = lines.groupBy("producto_id").agg(
        F.sum("cantidad").alias("unidades"),
        F.sum("subtotal").alias("ingresos"),
        F.sum("precio_unitario").alias("suma_precios"),
        F.count(F.lit(1)).alias("lineas"),
    )
    # The exact sum over the count keeps ~20 decimals before rounding to
    # cents; avg() would round to 6 places first and could round twice.
    agg = agg.withColumn("precio_promedio", F.col("suma_precios") / F.col("lineas"))
    p = st.producto.select("producto_id", F.col("nombre").alias("producto"), "costo_estandar")
    j = agg.join(p, "producto_id")
    margen = F.round(F.col("ingresos") - F.col("unidades") * F.col("costo_estandar"), 2)
    return j.select(
        "producto_id", "producto",
        F.col("unidades").cast("long"),
        money("ingresos").alias("ingresos"),
        F.round("precio_promedio", 2).cast(D12_2).alias("precio_promedio"),
        "costo_estandar",
        money(margen).alias("margen"),
        F.when(F.col("ingresos") == 0, F.lit(None)).otherwise(
            F.round(margen * 100 / F.col("ingresos"), 2)
        ).cast(D12_2).alias("margen_pct"),
    )


def receivables_aging(balances: DataFrame, accounts: DataFrame, st: Staged,
                      as_of: str) -> DataFrame:
    """Accounts with a balance, flagged overdue and with days late as of a date."""
    d = F.lit(as_of).cast("date")
    open_ = balances.where(F.col("saldo_pendiente") > 0).select("venta_id", "saldo_pendiente")
    a = accounts.select("venta_id", "cliente_id", "fecha_emision", "fecha_vencimiento", "monto_total")
    customers = st.cliente.select("cliente_id", F.col("nombre").alias("cliente"))
    j = open_.join(a, "venta_id").join(customers, "cliente_id")
    return j.select(
        "venta_id", "cliente", "fecha_emision", "fecha_vencimiento",
        money("monto_total").alias("monto_total"),
        money("saldo_pendiente").alias("saldo_pendiente"),
        F.when(F.col("fecha_vencimiento") < d, "VENCIDO").otherwise("AL DÍA").alias("alerta"),
        F.greatest(F.datediff(d, "fecha_vencimiento"), F.lit(0)).cast("int").alias("dias_mora"),
    )


def stock_band(stock: str, minimum: str) -> Column:
    s = F.col(stock)
    return (F.when(s == 0, "SIN STOCK").when(s <= F.col(minimum), "STOCK BAJO")
            .otherwise("OK"))


def material_alerts(st: Staged, stock: DataFrame) -> DataFrame:
    """Alert band for each active material against its minimum stock."""
    m = st.material.where(F.col("activo")).select(
        "material_id", "nombre", "stock_minimo", "unidad_medida_id", "proveedor_preferido_id"
    )
    suppliers = st.proveedor.select(
        F.col("proveedor_id").alias("proveedor_preferido_id"),
        F.col("nombre").alias("proveedor_preferido"),
    )
    j = m.join(stock.select("material_id", "stock"), "material_id").join(
        suppliers, "proveedor_preferido_id", "left"
    )
    return j.select(
        "material_id", "nombre", "stock", "stock_minimo", "unidad_medida_id",
        "proveedor_preferido", stock_band("stock", "stock_minimo").alias("estado"),
    )


def band_rank(col: str = "estado") -> Column:
    c = F.col(col)
    return F.when(c == "SIN STOCK", 0).when(c == "STOCK BAJO", 1).otherwise(2)


def product_alerts(st: Staged, stock: DataFrame) -> DataFrame:
    """Alert band for each active product against its reorder point."""
    p = st.producto.where(F.col("activo")).select("producto_id", "nombre")
    j = p.join(stock, "producto_id", "left")
    return j.select(
        "producto_id", "nombre",
        F.coalesce("cantidad_disponible", F.lit(0)).cast("long").alias("cantidad_disponible"),
        F.coalesce("cantidad_reservada", F.lit(0)).cast("int").alias("cantidad_reservada"),
        F.coalesce("punto_reorden", F.lit(5)).cast("int").alias("punto_reorden"),
    ).withColumn("estado", stock_band("cantidad_disponible", "punto_reorden"))


def batch_profitability(st: Staged) -> DataFrame:
    """Retail and wholesale price minus each batch's real unit cost."""
    p = st.producto.select(
        "producto_id", F.col("nombre").alias("producto"),
        "precio_venta_retail", "precio_venta_mayorista",
    )
    b = st.produccion.join(p, "producto_id")
    u = F.col("costo_unitario")
    return b.select(
        "produccion_id", "producto", "fecha_produccion", "cantidad_producida",
        F.col("costo_total").cast(D12_2).alias("costo_total"),
        F.round(u, 2).cast(D12_2).cast(T.DecimalType(10, 2)).alias("costo_unitario"),
        F.round(F.col("precio_venta_retail") - u, 2).cast(D12_2).alias("margen_retail"),
        F.round(F.col("precio_venta_mayorista") - u, 2).cast(D12_2).alias("margen_mayorista"),
    )


def monthly_summary(st: Staged, totals: DataFrame) -> DataFrame:
    """Revenue, expenses and their difference for each month with expenses."""
    g = st.gasto.groupBy("anio", "mes").agg(F.sum("monto").alias("total_gastos"))
    s = (st.venta.select("venta_id", "fecha_venta").join(totals, "venta_id")
         .groupBy(F.year("fecha_venta").alias("anio"), F.month("fecha_venta").alias("mes"))
         .agg(F.sum("total_venta").alias("total_ingresos")))
    j = g.join(s, ["anio", "mes"], "left")
    ing = F.coalesce("total_ingresos", F.lit(0)).cast(D18_2)
    return j.select(
        F.col("anio").cast("int"), F.col("mes").cast("int"),
        ing.alias("total_ingresos"),
        money("total_gastos").alias("total_gastos"),
        (ing - F.col("total_gastos")).cast(D18_2).alias("utilidad_bruta"),
    )


def kardex(st: Staged, k: int = 20) -> DataFrame:
    """The ``k`` latest material movements with the material's name.

    A top-k: each partition keeps its own best ``k`` before the final merge,
    so only ``k`` rows per partition cross the shuffle.
    """
    m = st.material.select("material_id", F.col("nombre").alias("material"), "unidad_medida_id")
    mv = st.movimiento_material.join(m, "material_id")
    top = mv.orderBy(F.col("fecha").desc(), F.col("movimiento_id").desc()).limit(k)
    return top.select(
        "movimiento_id", "fecha", "material", "tipo_movimiento", "cantidad",
        "unidad_medida_id", "precio_unitario", "total_valor", "referencia_tabla", "referencia_id",
    )


def user_activity(m: Marts) -> DataFrame:
    """Sales, margin, units produced and expenses of each user per year.

    Rows of no user, or of one who is not in the catalogue, come together under a null user.
    """
    def part(fact: DataFrame, **measures: Column) -> DataFrame:
        year = F.floor(F.col("tiempo_key") / 10000).cast("int").alias("anio")
        return fact.groupBy("usuario_id", year).agg(*[c.alias(name) for name, c in measures.items()])

    parts = [part(m.fact_ventas, ventas=F.countDistinct("venta_id_oltp"), total_ventas=F.sum("subtotal"),
                  margen_bruto=F.sum("margen_bruto")),
             part(m.fact_produccion, unidades_producidas=F.sum("cantidad_producida")),
             part(m.fact_gastos, total_gastos=F.sum("monto"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    users = m.st.usuario.select("usuario_id", "nombre", "rol", F.lit(True).alias("known"))
    rows = rows.join(users, "usuario_id", "left").withColumn("usuario_id", F.when(F.col("known"), F.col("usuario_id")))
    measures = [c for p in parts for c in p.columns if c not in ("usuario_id", "anio")]
    totals = rows.groupBy("usuario_id", "anio", "nombre", "rol").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    whole = ("ventas", "unidades_producidas")
    return totals.select("usuario_id", "anio", "nombre", "rol", *[
        (F.col(c).cast("long") if c in whole else money(c)).alias(c) for c in measures])
