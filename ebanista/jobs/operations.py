"""Jobs over the operational tables: generated columns, ledgers, balances, views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.jobs.common import staged, write_and_read
from ebanista.plans import activity as A
from ebanista.plans import ledgers as L
from ebanista.plans import views as V


# ------------------------------------------------------ generated columns

def line_subtotal_fill(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return st.detalle_venta.select(
        "detalle_venta_id", "venta_id", "producto_id", "cantidad", "precio_unitario", "subtotal")


def batch_cost_fill(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return st.produccion.select(
        "produccion_id", "orden_id", "producto_id", "cantidad_producida",
        "costo_materia_prima", "mano_de_obra", "costo_total", "costo_unitario")


def purchase_total_fill(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return st.compra_material.select(
        "compra_id", "material_id", "proveedor_id", "cantidad", "precio_unitario", "total_compra")


def expense_period_fill(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return st.gasto.select("gasto_id", "fecha", "categoria_id", "monto", "anio", "mes")


# ------------------------------------------------------ ledgers

def sale_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.sale_totals(staged(spark, root))


def sale_stock_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Stock change per product of the sale-line table read as a feed of inserts."""
    return L.sale_stock_deltas(L.line_inserts(staged(spark, root)))


def product_stock(spark: SparkSession, root: str) -> DataFrame:
    stock = L.product_stock(staged(spark, root))
    return write_and_read(stock, spark, root, "operational", "stock_producto_terminado")


def material_stock(spark: SparkSession, root: str) -> DataFrame:
    stock = L.material_stock(staged(spark, root))
    return write_and_read(stock, spark, root, "operational", "stock_material")


def material_movements_from_purchases(spark: SparkSession, root: str) -> DataFrame:
    return L.material_movements_from_purchases(staged(spark, root))


def cash_session_totals(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return L.cash_session_totals(st, L.sale_totals(st))


def cash_close(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    closed = L.cash_close(L.cash_session_totals(st, L.sale_totals(st)))
    return write_and_read(closed, spark, root, "operational", "caja")


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought in the 30, 90 and 365 days up to each date, and what they spent on average."""
    st = staged(spark, root)
    daily = write_and_read(A.daily_customers(st, L.sale_totals(st)), spark, root, "operational", "clientes_por_dia")
    blocks = write_and_read(A.day_blocks(daily), spark, root, "operational", "clientes_por_bloque")
    return A.active_customers(blocks, A.periods_up_to_each_day(daily, [30, 90, 365]))


def oversell_detection(spark: SparkSession, root: str) -> DataFrame:
    return L.oversell_detection(staged(spark, root))


# ------------------------------------------------------ operational views

def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    return V.sales_detail(staged(spark, root)).orderBy("fecha", "venta_id", "detalle_venta_id")


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return V.sales_by_product(staged(spark, root)).orderBy(F.col("ingresos").desc(), "producto_id")


def material_alerts(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    out = V.material_alerts(st, L.material_stock(st))
    return out.orderBy(V.band_rank("estado"), "nombre", "material_id")


def product_alerts(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    out = V.product_alerts(st, L.product_stock(st))
    return out.orderBy("cantidad_disponible", "producto_id")


def batch_profitability(spark: SparkSession, root: str) -> DataFrame:
    out = V.batch_profitability(staged(spark, root))
    return out.orderBy(F.col("fecha_produccion").desc(), "produccion_id")


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    st = staged(spark, root)
    return V.monthly_summary(st, L.sale_totals(st)).orderBy("anio", "mes")


def kardex(spark: SparkSession, root: str) -> DataFrame:
    return V.kardex(staged(spark, root), 20)
