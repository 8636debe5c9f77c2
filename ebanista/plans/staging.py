"""Staging layer: one current row per id, keys renamed, generated columns filled.

Each staged table keeps exactly one row per distinct id of its raw table:
exact repeats count once, and for the change-feed tables (customers and
production orders) the version with the greatest ``updated_at`` wins.  Keys
are renamed to ``<entity>_id``.  Nothing is dropped for bad values or unknown
references; the quality plans report those.

The generated columns of the source (line subtotal, batch total and unit
cost, purchase total, expense year and month) are filled here when the raw
copy lacks them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.operators.dedup import distinct_by_key, latest_by_key
from ebanista.operators.parts import by_key
from ebanista.sources.raw import RawTables
from ebanista.sources.schemas import MASTER_TABLES, VERSIONED_TABLES

# Staged key name of each raw table.
KEY_NAMES = {
    "venta": "venta_id",
    "detalle_venta": "detalle_venta_id",
    "produccion": "produccion_id",
    "orden_produccion": "orden_id",
    "compra_material": "compra_id",
    "movimiento_material": "movimiento_id",
    "gasto": "gasto_id",
    "cliente": "cliente_id",
    "producto": "producto_id",
    "material": "material_id",
    "proveedor": "proveedor_id",
    "categoria_gasto": "categoria_id",
}


def line_subtotal() -> Column:
    """Stored subtotal, else quantity × unit price, exact to the cent."""
    return F.coalesce(
        F.col("subtotal"),
        (F.col("cantidad") * F.col("precio_unitario")).cast(T.DecimalType(12, 2)),
    ).cast(T.DecimalType(12, 2))


def batch_total_cost() -> Column:
    """Stored total cost, else material cost + labour."""
    return F.coalesce(
        F.col("costo_total"), F.col("costo_materia_prima") + F.col("mano_de_obra")
    ).cast(T.DecimalType(12, 2))


def batch_unit_cost(total: Column) -> Column:
    """Stored unit cost, else total / units to 4 places, and 0 with no units."""
    computed = F.when(F.col("cantidad_producida") == 0, F.lit(0)).otherwise(
        F.round(total / F.col("cantidad_producida"), 4)
    )
    return F.coalesce(F.col("costo_unitario"), computed.cast(T.DecimalType(10, 4))).cast(
        T.DecimalType(10, 4)
    )


def purchase_total() -> Column:
    """Stored purchase total, else quantity × price rounded to the cent."""
    return F.coalesce(
        F.col("total_compra"),
        F.round(F.col("cantidad") * F.col("precio_unitario"), 2).cast(T.DecimalType(12, 2)),
    ).cast(T.DecimalType(12, 2))


def expense_year() -> Column:
    return F.coalesce(F.col("anio"), F.year("fecha")).cast("int")


def expense_month() -> Column:
    return F.coalesce(F.col("mes"), F.month("fecha")).cast("int")


def current_rows(raw: RawTables, name: str) -> DataFrame:
    """Distinct current rows of a raw table, with its raw column names."""
    df = raw[name]
    if name in VERSIONED_TABLES:
        return latest_by_key(df, "id", "updated_at")
    if name in MASTER_TABLES:
        # Master tables hold one row per id by contract; no shuffle needed.
        return df
    # Sale headers are dealt like their lines, so that the two are joined without another shuffle.
    size = raw.size("detalle_venta" if name == "venta" else name)
    return distinct_by_key(by_key(df, "id", size), "id")


class Staged:
    """Staged tables of one raw folder, built lazily."""

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    def current(self, name: str) -> DataFrame:
        return current_rows(self.raw, name)

    def current_where(self, name: str, condition: Column) -> DataFrame:
        """Current rows that meet ``condition``.

        Repeats that are exact copies meet it alike, so only the rows that do are shuffled to remove them.
        """
        if name in VERSIONED_TABLES or name in MASTER_TABLES:
            return self.current(name).where(condition)
        return distinct_by_key(self.raw[name].where(condition), "id")

    @cached_property
    def venta(self) -> DataFrame:
        return self.current("venta").select(
            F.col("id").alias("venta_id"), F.col("fecha").alias("fecha_venta"),
            "cliente_id", "tipo_venta_id", "total_venta", "usuario_id",
            "observaciones", "created_at",
        )

    @cached_property
    def detalle_venta(self) -> DataFrame:
        # Sale lines are the largest table and are almost always joined to
        # their header.  Copies share their venta_id, so one shuffle by
        # venta_id serves both the de-duplication and the join with headers.
        lines = by_key(self.raw.detalle_venta, "venta_id", self.raw.size("detalle_venta"))
        lines = distinct_by_key(lines, ["venta_id", "id"])
        return lines.select(
            F.col("id").alias("detalle_venta_id"), "venta_id", "producto_id",
            "cantidad", "precio_unitario", line_subtotal().alias("subtotal"), "created_at",
        )

    @cached_property
    def produccion(self) -> DataFrame:
        total = batch_total_cost()
        return self.current("produccion").select(
            F.col("id").alias("produccion_id"), F.col("orden_produccion_id").alias("orden_id"),
            "fecha_produccion", "producto_id", "cantidad_producida",
            "costo_materia_prima", "mano_de_obra", total.alias("costo_total"),
            batch_unit_cost(total).alias("costo_unitario"), "destino_id", "notas", "created_at",
        )

    @cached_property
    def orden_produccion(self) -> DataFrame:
        return self.current("orden_produccion").select(
            F.col("id").alias("orden_id"), "numero_orden", "fecha_inicio",
            "fecha_fin_estimada", "fecha_fin_real", "producto_id", "cantidad_ordenada",
            "cantidad_producida", "estado", F.col("responsable_id").alias("usuario_id"),
            "costo_mp_estimado", "costo_mo_estimado", "notas", "created_at",
        )

    @cached_property
    def compra_material(self) -> DataFrame:
        return self.current("compra_material").select(
            F.col("id").alias("compra_id"), "fecha", "proveedor_id", "material_id",
            "cantidad", "precio_unitario", purchase_total().alias("total_compra"),
            "factura_numero", "notas", "usuario_id", "created_at",
        )

    @cached_property
    def movimiento_material(self) -> DataFrame:
        return self.current("movimiento_material").select(
            F.col("id").alias("movimiento_id"), "fecha", "material_id", "tipo_movimiento",
            "cantidad", "precio_unitario", "total_valor", "referencia_id",
            "referencia_tabla", "notas", "created_at",
        )

    @cached_property
    def gasto(self) -> DataFrame:
        return self.current("gasto").select(
            F.col("id").alias("gasto_id"), "fecha", "categoria_id",
            expense_year().alias("anio"), expense_month().alias("mes"), "monto",
            "detalle", "comprobante", "usuario_id", "created_at",
        )

    @cached_property
    def cliente(self) -> DataFrame:
        return self.current("cliente").select(
            F.col("id").alias("cliente_id"), "tipo_cliente_id", "documento", "nombre",
            "razon_social", "direccion", "telefono", "email", "limite_credito",
            "saldo_pendiente", "estado", "activo", "created_at",
        )

    @cached_property
    def producto(self) -> DataFrame:
        return self.current("producto").withColumnRenamed("id", "producto_id")

    @cached_property
    def material(self) -> DataFrame:
        return self.current("material").withColumnRenamed("id", "material_id")

    @cached_property
    def proveedor(self) -> DataFrame:
        return self.current("proveedor").withColumnRenamed("id", "proveedor_id")

    @cached_property
    def categoria_gasto(self) -> DataFrame:
        return self.current("categoria_gasto").withColumnRenamed("id", "categoria_id")

    @cached_property
    def usuario(self) -> DataFrame:
        return self.current("usuario").withColumnRenamed("id", "usuario_id")

    @cached_property
    def pago_cliente(self) -> DataFrame:
        return self.current("pago_cliente").select(
            F.col("id").alias("pago_id"), "cliente_id", "fecha", "monto", "metodo_pago", "referencia", "usuario_id",
            "created_at",
        )

    @cached_property
    def devolucion_venta(self) -> DataFrame:
        return self.current("devolucion_venta").withColumnRenamed("id", "devolucion_id")

    @cached_property
    def receta_producto(self) -> DataFrame:
        """The material list: what one unit of a product needs of each material."""
        return self.current("receta_producto").withColumnRenamed("id", "receta_id")

    def tables(self) -> dict[str, DataFrame]:
        """All twelve staged tables by raw table name."""
        return {name: getattr(self, name) for name in KEY_NAMES}
