"""Sales put right afterwards: goods returned, and sale lines corrected or cancelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebanista.functions.columns import money
from ebanista.plans.ledgers import stock_images
from ebanista.plans.staging import Staged


def split_returns(st: Staged) -> tuple[DataFrame, DataFrame]:
    """Returns to take in, and those set aside because their quantity is not above 0."""
    right = F.coalesce(F.col("cantidad") > 0, F.lit(False))
    return st.devolucion_venta.where(right), st.devolucion_venta.where(~right).withColumn("regla", F.lit("cantidad_positiva"))


def returns_by_product(st: Staged, returns: DataFrame) -> DataFrame:
    """Number, units and refunds of the returns of each product.

    The product is that of the returned line.  Returns without a known line and product stand
    under a null product.  Only lines that a return names are read beyond their id.
    """
    named = returns.select(F.col("detalle_venta_id").alias("id")).distinct()
    lines = st.raw.detalle_venta.select("id", "producto_id").join(named, "id", "left_semi").dropDuplicates(["id"])
    known = lines.join(st.producto.select("producto_id"), "producto_id", "left_semi").withColumnRenamed("id", "detalle_venta_id")
    return returns.join(known, "detalle_venta_id", "left").groupBy("producto_id").agg(
        F.count("*").alias("devoluciones"), F.sum("cantidad").alias("unidades"), F.sum("monto_reembolsado").alias("reembolsado"))


def stock_after_returns(stock: DataFrame, returned: DataFrame) -> DataFrame:
    """Finished stock (rows of ``product_stock``) with the returned units back on the shelf."""
    units = returned.where("producto_id is not null").select("producto_id", F.col("unidades").alias("devuelto"))
    back = F.coalesce("devuelto", F.lit(0)).cast("long")
    return stock.join(units, "producto_id", "left").withColumns(
        {"devuelto": back, "cantidad_disponible": F.col("cantidad_disponible") + back})


def sale_returns(stock: DataFrame, returned: DataFrame) -> DataFrame:
    """Returns and stock per product, and a row without a product for returns that restock nothing."""
    return stock.select("producto_id", "cantidad_disponible").join(returned, "producto_id", "full_outer").select(
        "producto_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("devoluciones", "unidades")],
        money(F.coalesce("reembolsado", F.lit(0))).alias("reembolsado"), F.col("cantidad_disponible").alias("disponible"))


def line_changes(lines: DataFrame, log: DataFrame) -> DataFrame:
    """The change log of sale lines with what each line was before and after every change.

    ``log`` has ``detalle_venta_id``, ``orden`` (the order of a line's changes), ``op`` ('U' update,
    'D' delete) and the line's new ``producto_id`` and ``cantidad``.  A change starts from what the one
    before it left, the first from the stored line.  Changes of unknown or already deleted lines do nothing.
    """
    order = Window.partitionBy("detalle_venta_id").orderBy("orden")
    stored = lines.select("detalle_venta_id", "venta_id", F.col("producto_id").alias("p0"), F.col("cantidad").alias("c0"))

    def before(column: str, first: str) -> Column:
        return F.when(F.row_number().over(order) == 1, F.col(first)).otherwise(F.lag(column).over(order))

    deleted = F.count_if(F.col("op") == "D").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return log.join(stored, "detalle_venta_id").select(
        "detalle_venta_id", "venta_id", "orden", "op",
        before("producto_id", "p0").alias("old_producto_id"), before("cantidad", "c0").alias("old_cantidad"),
        F.col("producto_id").alias("new_producto_id"), F.col("cantidad").alias("new_cantidad"), deleted.alias("borrada"),
    ).where("borrada = 0").drop("borrada")


def corrected_lines(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """All sale lines after ``changes`` (rows of ``line_changes``); a changed line gets a new subtotal."""
    last = changes.groupBy("detalle_venta_id").agg(
        F.max_by(F.struct("op", "new_producto_id", "new_cantidad"), "orden").alias("fin"))
    changed = F.col("fin").isNotNull()
    return lines.join(last, "detalle_venta_id", "left").where("fin is null or fin.op <> 'D'").withColumns({
        "producto_id": F.when(changed, F.col("fin.new_producto_id")).otherwise(F.col("producto_id")),
        "cantidad": F.when(changed, F.col("fin.new_cantidad")).otherwise(F.col("cantidad")),
        "subtotal": F.when(changed, F.col("fin.new_cantidad") * F.col("precio_unitario")).otherwise(
            F.col("subtotal")).cast("decimal(12,2)"),
    }).select(lines.columns)


def changed_sale_totals(sales: DataFrame, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """New totals of the sales that ``changes`` touch, from their corrected ``lines``; 0 if none is left."""
    touched = sales.select("venta_id").join(changes.select("venta_id"), "venta_id", "left_semi")
    counted = lines.where("cantidad > 0").select("venta_id", "subtotal")
    return touched.join(counted, "venta_id", "left").groupBy("venta_id").agg(
        money(F.coalesce(F.sum("subtotal"), F.lit(0))).alias("total_venta"))


def stock_corrections(changes: DataFrame) -> DataFrame:
    """Units that corrected lines give back to each product and take from it, and the difference."""
    back = F.col("vuelve")
    sums = stock_images(changes).groupBy("producto_id").agg(
        *[F.coalesce(F.sum(F.when(which, F.col("unidades"))), F.lit(0)).alias(name)
          for name, which in (("devuelto", back), ("descontado", ~back))])
    return sums.withColumn("neto", F.col("devuelto") - F.col("descontado"))
