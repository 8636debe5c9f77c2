"""Star-schema warehouse: dimensions, facts, calendars and axes.

Four facts share the dimensions: sales at sale-line grain, production at
batch grain, inventory at material-movement grain and expenses at expense
grain.  Every fact carries an integer date key ``yyyymmdd`` computed from its
own date, so no fact needs a join to the calendar to be grouped by period.
Catalogue dimensions are tiny and fixed; Spark broadcasts them by size.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.functions.columns import (
    CUSTOMER_TYPE_NAMES, SALE_TYPE_NAMES, UNIT_NAMES, code_name, date_key, money,
)
from ebanista.functions.text import repair_text
from ebanista.plans.staging import Staged

D18_2 = T.DecimalType(18, 2)
D18_4 = T.DecimalType(18, 4)

# Production destinations by code.
DESTINATION_NAMES = {
    1: "Stock + pedidos", 2: "Mayoristas", 3: "Stock", 4: "Retail", 5: "Pedidos finales",
}


def key_year(key: str = "tiempo_key"):
    return (F.col(key) / 10000).cast("int")


def key_month(key: str = "tiempo_key"):
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def key_day(key: str = "tiempo_key"):
    return (F.col(key) % 100).cast("int")


def key_date(key: str = "tiempo_key"):
    return F.make_date(key_year(key), key_month(key), key_day(key))


def dim_tiempo(st: Staged) -> DataFrame:
    """One row per distinct non-null date of sales, batches, movements and expenses.

    Repeated rows are exact copies and share their date, so the dates are
    taken straight from the raw scans: each source shrinks to its distinct
    dates map-side, and no table is shuffled whole to remove repeats first.
    """
    raw = st.raw
    dates = [
        raw.venta.select("fecha"),
        raw.produccion.select(F.col("fecha_produccion").alias("fecha")),
        raw.movimiento_material.select("fecha"),
        raw.gasto.select("fecha"),
    ]
    # Distinct per source first, so each side shrinks to a few thousand dates
    # before the union is shuffled.
    fechas = reduce(DataFrame.unionByName, [d.distinct() for d in dates])
    fechas = fechas.where(F.col("fecha").isNotNull()).distinct()
    return calendar_columns(fechas)


def calendar_columns(fechas: DataFrame) -> DataFrame:
    f = F.col("fecha")
    return fechas.select(
        date_key(f).alias("fecha_key"),
        f.alias("fecha"),
        F.dayofmonth(f).cast("int").alias("dia"),
        F.month(f).cast("int").alias("mes"),
        F.date_format(f, "MMMM").alias("mes_nombre"),
        F.quarter(f).cast("int").alias("trimestre"),
        F.year(f).cast("int").alias("anio"),
        (F.dayofweek(f) - 1).cast("int").alias("dia_semana_num"),
        F.date_format(f, "EEEE").alias("dia_semana_nombre"),
        F.weekofyear(f).cast("int").alias("semana_anio"),
    )


def dim_producto(st: Staged) -> DataFrame:
    p = st.producto
    return p.select(
        "producto_id", "nombre",
        money("costo_estandar").alias("costo_estandar"),
        money("precio_venta_retail").alias("precio_venta_retail"),
        money("precio_venta_mayorista").alias("precio_venta_mayorista"),
        money(F.round(F.col("precio_venta_retail") - F.col("costo_estandar"), 2)).alias("margen_retail"),
        money(F.round(F.col("precio_venta_mayorista") - F.col("costo_estandar"), 2)).alias("margen_mayorista"),
        "activo",
    )


def dim_cliente(st: Staged) -> DataFrame:
    c = st.cliente
    return c.select(
        "cliente_id", "documento", "nombre",
        F.coalesce("razon_social", "nombre").alias("razon_social"),
        code_name("tipo_cliente_id", CUSTOMER_TYPE_NAMES).alias("tipo_cliente"),
        "direccion", "telefono", "email",
        money("limite_credito").alias("limite_credito"),
        "estado", "activo",
    )


def dim_material(st: Staged) -> DataFrame:
    m = st.material
    names = {k: v[0] for k, v in UNIT_NAMES.items()}
    abbrevs = {k: v[1] for k, v in UNIT_NAMES.items()}
    return m.select(
        "material_id", "nombre",
        code_name("unidad_medida_id", names).alias("unidad_nombre"),
        code_name("unidad_medida_id", abbrevs).alias("unidad_abreviatura"),
        money("stock_minimo").alias("stock_minimo"),
        "activo",
    )


def dim_proveedor(st: Staged) -> DataFrame:
    return st.proveedor.select(
        "proveedor_id", "ruc", "nombre", "contacto", "telefono", "email", "direccion", "activo",
    )


def dim_categoria_gasto(st: Staged) -> DataFrame:
    return st.categoria_gasto.select(
        "categoria_id", F.col("nombre").alias("categoria"), F.col("tipo").alias("tipo_gasto"),
    )


def dim_usuario(st: Staged) -> DataFrame:
    """Users with their role, inactive ones too; the name and email lose stray spaces and broken characters."""
    return st.usuario.select(
        "usuario_id", repair_text(F.trim("nombre")).alias("nombre"), F.trim("email").alias("email"), "rol", "activo",
    )


def dim_destino_prod(spark: SparkSession) -> DataFrame:
    rows = sorted(DESTINATION_NAMES.items())
    return spark.createDataFrame(rows, "destino_id long, destino string")


def dim_tipo_venta(spark: SparkSession) -> DataFrame:
    rows = sorted(SALE_TYPE_NAMES.items())
    return spark.createDataFrame(rows, "tipo_venta_id long, tipo_venta string")


def fact_ventas(st: Staged) -> DataFrame:
    """Sale lines with header attributes, cost at current standard cost and margin."""
    lines = st.detalle_venta
    headers = st.venta.select("venta_id", "fecha_venta", "cliente_id", "tipo_venta_id", "usuario_id")
    products = st.producto.select("producto_id", "costo_estandar")
    joined = lines.join(headers, "venta_id").join(products, "producto_id")
    cost = F.col("costo_estandar") * F.col("cantidad")
    subtotal = F.col("subtotal").cast(D18_2)
    margin = F.round(subtotal - cost, 2)
    return joined.select(
        F.col("detalle_venta_id").cast("long").alias("detalle_venta_id"),
        date_key("fecha_venta").alias("tiempo_key"),
        "cliente_id", "producto_id", "tipo_venta_id", "usuario_id",
        F.col("venta_id").alias("venta_id_oltp"),
        F.col("cantidad").cast("long").alias("cantidad"),
        money("precio_unitario").alias("precio_unitario"),
        subtotal.alias("subtotal"),
        money("costo_estandar").alias("costo_estandar"),
        money(F.round(cost, 2)).alias("costo_total"),
        money(margin).alias("margen_bruto"),
        money(
            F.when(subtotal > 0, F.round(margin * 100 / subtotal, 2)).otherwise(F.lit(0))
        ).alias("pct_margen"),
    )


def fact_produccion(st: Staged) -> DataFrame:
    """Batches with their order number and the order's responsible user."""
    orders = st.orden_produccion.select("orden_id", "numero_orden", "usuario_id")
    b = st.produccion.join(orders, "orden_id", "left")
    return b.select(
        "produccion_id",
        date_key("fecha_produccion").alias("tiempo_key"),
        "producto_id", "destino_id", "usuario_id",
        F.col("orden_id").alias("orden_id_oltp"),
        "numero_orden",
        F.col("cantidad_producida").cast("long").alias("cantidad_producida"),
        money("costo_materia_prima").alias("costo_materia_prima"),
        money("mano_de_obra").alias("mano_de_obra"),
        money("costo_total").alias("costo_total"),
        F.col("costo_unitario").cast(D18_4).alias("costo_unitario"),
    )


PURCHASE_TAG = "compra_material"
CONSUMPTION_TAG = "consumo_material"


def fact_inventario(st: Staged) -> DataFrame:
    """Movements; the supplier comes from the purchase a movement is tagged with."""
    purchases = st.compra_material.select(
        F.col("compra_id").alias("referencia_id"),
        F.lit(PURCHASE_TAG).alias("referencia_tabla"),
        "proveedor_id",
    )
    m = st.movimiento_material.join(purchases, ["referencia_id", "referencia_tabla"], "left")
    return m.select(
        "movimiento_id",
        date_key("fecha").alias("tiempo_key"),
        "material_id", "proveedor_id", "tipo_movimiento",
        money("cantidad").alias("cantidad"),
        money("precio_unitario").alias("precio_unitario"),
        money("total_valor").alias("total_valor"),
        "referencia_id", "referencia_tabla", "notas",
    )


def fact_gastos(st: Staged) -> DataFrame:
    g = st.gasto
    return g.select(
        "gasto_id",
        date_key("fecha").alias("tiempo_key"),
        "categoria_id", "usuario_id",
        F.col("anio").cast("long").alias("anio"),
        F.col("mes").cast("long").alias("mes"),
        money("monto").alias("monto"),
        "detalle", "comprobante",
    )


def dense_calendar(tiempo: DataFrame) -> DataFrame:
    """Every day of the whole years spanned by the calendar dimension."""
    bounds = tiempo.agg(F.min("anio").alias("y0"), F.max("anio").alias("y1"))
    days = bounds.select(
        F.explode(
            F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))
        ).alias("fecha")
    )
    f = F.col("fecha")
    return days.select(
        f,
        F.year(f).cast("int").alias("anio"),
        F.month(f).cast("int").alias("mes"),
        F.quarter(f).cast("int").alias("trimestre_num"),
        F.concat(F.lit("Qtr "), F.quarter(f).cast("string")).alias("trimestre"),
        F.dayofmonth(f).cast("int").alias("dia"),
    )


def month_axis(tiempo: DataFrame) -> DataFrame:
    return tiempo.select(
        F.lit("mes").alias("eje"),
        F.col("mes").cast("int").alias("numero"),
        F.col("mes_nombre").alias("nombre"),
    ).distinct()


def day_axis(spark: SparkSession) -> DataFrame:
    return spark.range(1, 32).select(
        F.lit("dia").alias("eje"),
        F.col("id").cast("int").alias("numero"),
        F.lit(None).cast("string").alias("nombre"),
    )


def period_axes(tiempo: DataFrame) -> DataFrame:
    return month_axis(tiempo).unionByName(day_axis(tiempo.sparkSession))


class Marts:
    """The warehouse marts of one raw folder, built lazily from staging."""

    def __init__(self, staged: Staged):
        self.st = staged
        self.spark = staged.spark

    @cached_property
    def dim_tiempo(self) -> DataFrame:
        return dim_tiempo(self.st)

    @cached_property
    def dim_producto(self) -> DataFrame:
        return dim_producto(self.st)

    @cached_property
    def dim_cliente(self) -> DataFrame:
        return dim_cliente(self.st)

    @cached_property
    def dim_material(self) -> DataFrame:
        return dim_material(self.st)

    @cached_property
    def dim_proveedor(self) -> DataFrame:
        return dim_proveedor(self.st)

    @cached_property
    def dim_usuario(self) -> DataFrame:
        return dim_usuario(self.st)

    @cached_property
    def dim_categoria_gasto(self) -> DataFrame:
        return dim_categoria_gasto(self.st)

    @cached_property
    def dim_destino_prod(self) -> DataFrame:
        return dim_destino_prod(self.spark)

    @cached_property
    def dim_tipo_venta(self) -> DataFrame:
        return dim_tipo_venta(self.spark)

    @cached_property
    def fact_ventas(self) -> DataFrame:
        return fact_ventas(self.st)

    @cached_property
    def fact_produccion(self) -> DataFrame:
        return fact_produccion(self.st)

    @cached_property
    def fact_inventario(self) -> DataFrame:
        return fact_inventario(self.st)

    @cached_property
    def fact_gastos(self) -> DataFrame:
        return fact_gastos(self.st)

    DIMENSIONS = (
        "dim_tiempo", "dim_producto", "dim_cliente", "dim_material", "dim_proveedor",
        "dim_usuario", "dim_categoria_gasto", "dim_destino_prod", "dim_tipo_venta",
    )
    FACTS = ("fact_ventas", "fact_produccion", "fact_inventario", "fact_gastos")

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.DIMENSIONS + self.FACTS}
