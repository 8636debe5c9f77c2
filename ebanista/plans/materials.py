"""Materials by list: what production has consumed, and what open orders still need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.functions.columns import money
from ebanista.plans.ledgers import SALIDA, material_stock
from ebanista.plans.marts import CONSUMPTION_TAG
from ebanista.plans.staging import Staged

# States of production orders that are still to be finished.
OPEN_STATES = ["planificada", "en_proceso"]


def known_lists(st: Staged) -> DataFrame:
    """Lines of the material lists whose material exists."""
    return st.receta_producto.join(st.material.select("material_id"), "material_id", "left_semi")


def consumption(st: Staged) -> DataFrame:
    """What each batch consumed, by line of its product's material list.

    Dated when the batch was recorded (in UTC), or made if that is unknown.  Quantities that round to 0 are left out.
    """
    recorded = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    batches = st.produccion.select(
        "produccion_id", "producto_id", "cantidad_producida", F.coalesce(recorded, "fecha_produccion").alias("fecha"))
    used = batches.join(known_lists(st), "producto_id").withColumn(
        "cantidad_consumida", money(F.round(F.col("cantidad_producida") * F.col("cantidad"), 2)))
    return used.where("cantidad_consumida > 0").select(
        "produccion_id", "receta_id", "fecha", "material_id", "cantidad_consumida", "costo_unitario",
        money(F.round(F.col("cantidad_consumida") * F.col("costo_unitario"), 2)).alias("costo_total"))


def consumption_movements(consumed: DataFrame) -> DataFrame:
    """The outbound ledger movement of each consumption row, tagged with that row's key."""
    return consumed.select(
        "produccion_id", "receta_id", "fecha", "material_id", F.lit(SALIDA).alias("tipo_movimiento"),
        F.col("cantidad_consumida").alias("cantidad"), F.col("costo_unitario").alias("precio_unitario"),
        F.col("costo_total").alias("total_valor"), F.lit(CONSUMPTION_TAG).alias("referencia_tabla"))


def material_requirements(st: Staged) -> DataFrame:
    """Material that open production orders need, against stock: one row per material.

    Orders are summed by product before they meet the material lists, so the join has as many rows as the lists.
    """
    missing = F.col("cantidad_ordenada") - F.col("cantidad_producida")
    to_make = st.orden_produccion.where(F.col("estado").isin(OPEN_STATES) & (missing > 0)).groupBy("producto_id").agg(
        F.count("*").alias("ordenes"), F.sum(missing).alias("unidades"))
    per_unit = st.receta_producto.groupBy("producto_id", "material_id").agg(F.sum("cantidad").alias("cantidad"))
    needed = per_unit.join(to_make, "producto_id").groupBy("material_id").agg(
        F.sum("ordenes").alias("ordenes"), F.sum(F.col("cantidad") * F.col("unidades")).alias("necesario"))
    need = money(F.round(F.coalesce("necesario", F.lit(0)), 2))
    return st.material.select("material_id", F.col("proveedor_preferido_id").alias("proveedor_id")).join(
        material_stock(st).select("material_id", "stock"), "material_id").join(needed, "material_id", "left").select(
        "material_id", F.coalesce("ordenes", F.lit(0)).cast("long").alias("ordenes"), need.alias("necesario"), "stock",
        money(F.greatest(need - F.col("stock"), F.lit(0))).alias("faltante"), "proveedor_id")
