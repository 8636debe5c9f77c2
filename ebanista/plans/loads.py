"""Loading operational rows: merges, reloads, key resolution, document split,
text repair, and the full operational load with its rule quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.functions.text import repair_text
from ebanista.operators.lookup import resolve_keys
from ebanista.operators.merge import insert_missing, update_where
from ebanista.plans import quality as Q
from ebanista.plans.staging import (
    Staged, batch_total_cost, batch_unit_cost, expense_month, expense_year, line_subtotal,
    purchase_total,
)
from ebanista.sources.schemas import GROWING_TABLES, RAW_SCHEMAS


def customer_insert_missing(st: Staged) -> DataFrame:
    """Insert every stored customer row into an empty table; any key conflict does nothing."""
    rows = st.raw.cliente.dropDuplicates(["id", "updated_at"])
    empty = st.spark.createDataFrame([], RAW_SCHEMAS["cliente"])
    return insert_missing(empty, rows, ["id", "documento"], ["created_at", "updated_at", "id"])


def production_order_update(st: Staged, as_of: str) -> DataFrame:
    """Complete orders that have batches: state, produced units, finish date, stamp."""
    orders = st.current("orden_produccion")
    done = st.current("produccion").groupBy(F.col("orden_produccion_id").alias("id")).agg(
        F.lit("completada").alias("estado_nuevo"),
        F.sum("cantidad_producida").alias("producida"),
        F.max("fecha_produccion").alias("fin"),
    )
    return update_where(
        orders.withColumn("cantidad_producida", F.col("cantidad_producida").cast("long")),
        done, "id",
        {"estado": "estado_nuevo", "cantidad_producida": "producida", "fecha_fin_real": "fin"},
        "updated_at", F.lit(as_of).cast("timestamp"),
    )


def sales_with_year(st: Staged) -> tuple[DataFrame, DataFrame]:
    """Sale headers and lines with the year of the sale; lines of unknown sales have none."""
    headers = st.current("venta").withColumn("anio", F.year("fecha"))
    years = headers.select(F.col("id").alias("venta_id"), "anio")
    return headers, st.current("detalle_venta").join(years, "venta_id", "left")


def sales_by_year_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct headers and lines per year of the header date; orphan lines under a null year."""
    h = headers.select("id", F.year("fecha").alias("anio")).distinct()
    per_year = h.groupBy(F.col("anio").alias("y_h")).agg(F.count_distinct("id").alias("ventas"))
    lines_year = lines.select("id", "venta_id").distinct().join(
        h.select(F.col("id").alias("venta_id"), F.col("anio").alias("y_l")), "venta_id", "left")
    line_counts = lines_year.groupBy("y_l").agg(F.count_distinct("id").alias("lineas"))
    out = per_year.join(line_counts, F.col("y_h").eqNullSafe(F.col("y_l")), "full_outer")
    return out.select(
        F.coalesce("y_h", "y_l").cast("int").alias("anio"),
        F.coalesce("ventas", F.lit(0)).cast("long").alias("ventas"),
        F.coalesce("lineas", F.lit(0)).cast("long").alias("lineas"),
    )


def purchase_key_resolution(st: Staged) -> DataFrame:
    """Purchases named by supplier tax id and material name, resolved back to ids; ``motivo`` names a failed lookup."""
    purchases = st.current("compra_material")
    suppliers = st.current("proveedor")
    materials = st.current("material")
    batch = purchases.join(
        suppliers.select(F.col("id").alias("proveedor_id"), "ruc"), "proveedor_id", "left"
    ).join(
        materials.select(F.col("id").alias("material_id"), F.col("nombre").alias("material_nombre")),
        "material_id", "left",
    ).drop("proveedor_id", "material_id").withColumnRenamed("id", "compra_id")
    resolved = resolve_keys(batch, [
        ("proveedor", suppliers.select(F.col("ruc").alias("__ruc"), "id"), "__ruc", "id", "ruc"),
        ("material", materials.select(F.col("nombre").alias("__nombre"), "id"), "__nombre", "id",
         "material_nombre"),
    ])
    return resolved.drop("ruc", "material_nombre").withColumnsRenamed(
        {"__id_proveedor": "proveedor_id", "__id_material": "material_id"})


def sale_documents(st: Staged) -> DataFrame:
    """One nested document per sale: header fields and the list of its lines."""
    headers = st.current("venta").select(F.col("id").alias("venta_id"), "fecha", "cliente_id")
    lines = st.detalle_venta.groupBy("venta_id").agg(F.collect_list(F.struct(
        "detalle_venta_id", "producto_id", "cantidad", "precio_unitario")).alias("lineas"))
    return headers.join(lines, "venta_id", "left")


def split_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header rows and line rows that share the document's sale id."""
    headers = docs.select("venta_id", "fecha", "cliente_id")
    lines = docs.select("venta_id", "fecha", "cliente_id", F.explode("lineas").alias("l")).select(
        "l.detalle_venta_id", "venta_id", "fecha", "cliente_id",
        "l.producto_id", "l.cantidad", "l.precio_unitario")
    return headers, lines


# Text columns repaired by the mojibake repair, per table.
REPAIRED_COLUMNS = [
    ("producto", "nombre"), ("material", "nombre"), ("proveedor", "nombre"),
    ("cliente", "nombre"), ("cliente", "razon_social"), ("cliente", "direccion"),
    ("gasto", "detalle"),
]


def mojibake_repair(st: Staged) -> DataFrame:
    """Distinct values that the repair changes, with their repaired text."""
    parts = []
    for table, column in REPAIRED_COLUMNS:
        values = st.raw[table].select(F.col(column).alias("original")).where(
            F.col("original").contains("Ã")).distinct()
        parts.append(values.select(
            F.lit(table).alias("tabla"), F.lit(column).alias("columna"), "original",
            repair_text("original").alias("reparado"),
        ).where(F.col("reparado") != F.col("original")))
    return reduce(DataFrame.unionByName, parts)


def repaired_table(df: DataFrame, table: str) -> DataFrame:
    """A copy of a raw table with its text columns repaired."""
    cols = {c for t, c in REPAIRED_COLUMNS if t == table}
    return df.select(*[repair_text(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_generated(df: DataFrame, table: str) -> DataFrame:
    """Fill the generated columns of a raw table (raw column names kept)."""
    if table == "detalle_venta":
        return df.withColumn("subtotal", line_subtotal())
    if table == "produccion":
        total = batch_total_cost()
        return df.withColumn("costo_unitario", batch_unit_cost(total)).withColumn("costo_total", total)
    if table == "compra_material":
        return df.withColumn("total_compra", purchase_total())
    if table == "gasto":
        return df.withColumn("anio", expense_year()).withColumn("mes", expense_month())
    return df


def operational_split(st: Staged, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with generated columns filled, rejected rows with rule names)."""
    accepted, rejected = Q.split_by_rules(st, table)
    return fill_generated(accepted, table), rejected


def load_counts(st: Staged, table: str, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    read = st.raw[table].agg(F.count(F.lit(1)).alias("leidas"))
    ok = accepted.agg(F.count(F.lit(1)).alias("aceptadas"))
    bad = rejected.agg(F.count(F.lit(1)).alias("rechazadas"))
    return read.select(
        F.lit(table).alias("tabla"), F.col("leidas").cast("long"),
        ok.select("aceptadas").scalar().cast("long").alias("aceptadas"),
        bad.select("rechazadas").scalar().cast("long").alias("rechazadas"))


LOADED_TABLES = GROWING_TABLES
