"""Jobs over returns, corrected sales and the materials that production uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebanista.jobs.common import staged, write_and_read
from ebanista.plans import corrections as C
from ebanista.plans import ledgers as L
from ebanista.plans import materials as M


def sale_returns(spark: SparkSession, root: str) -> DataFrame:
    """Take in all returns: stock goes up, refunds are totalled, and returns without units are set aside."""
    st = staged(spark, root)
    taken, aside = C.split_returns(st)
    write_and_read(aside, spark, root, "operational", "devolucion_apartada")
    returned = write_and_read(C.returns_by_product(st, taken), spark, root, "operational", "devolucion_producto")
    stock = write_and_read(C.stock_after_returns(L.product_stock(st), returned),
                           spark, root, "operational", "stock_tras_devoluciones")
    return C.sale_returns(stock, returned)


def correct_sales(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Apply a change log to the sale lines; units returned and taken per product.

    Writes the corrected lines and the new totals of the sales that the log touches.
    """
    st = staged(spark, root)
    changes = write_and_read(C.line_changes(st.detalle_venta, log), spark, root, "operational", "cambio_detalle")
    lines = write_and_read(C.corrected_lines(st.detalle_venta, changes), spark, root, "operational", "detalle_corregido")
    write_and_read(C.changed_sale_totals(st.venta, lines, changes), spark, root, "operational", "total_corregido")
    return C.stock_corrections(changes)


def consumption_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Book what production consumed: consumption rows, and a ledger movement for each."""
    consumed = write_and_read(M.consumption(staged(spark, root)), spark, root, "operational", "consumo_material")
    return write_and_read(M.consumption_movements(consumed), spark, root, "operational", "movimiento_consumo")


def material_requirements(spark: SparkSession, root: str) -> DataFrame:
    """What to buy so that all open production orders can be finished."""
    return M.material_requirements(staged(spark, root))
