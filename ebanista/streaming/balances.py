"""Balances kept current as rows arrive (Structured Streaming).

Design, shared by the streams:

- Sources are read with ``readStream`` and their declared schema.
- The rows of each micro-batch go to ``<sink>/arrived/batch=<id>``.  There is no
  watermark: a late row must still count, so what has arrived is kept, as a
  table and not in the memory of executors.
- A micro-batch looks up the earlier rows of the keys that it names, and no
  others.  A row counts in the batch that first brings it, so repeats count
  once; a sale line counts once its header has arrived too, in whichever order
  the two come.  Everything runs in the JVM; no Python runs per row or per
  group.
- Each micro-batch writes only its deltas to ``<sink>/deltas/batch=<id>``.  A
  batch replayed after a restart writes both folders again, so the sink is
  idempotent.  The balance is the sum of all deltas, computed when read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.operators.parts import by_key
from ebanista.sources.schemas import RAW_SCHEMAS
from ebanista.sources.sinks import is_folder, stored_bytes

D18_2 = T.DecimalType(18, 2)


def read_stream(spark: SparkSession, root: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table under ``root`` with its declared schema.

    ``<root>/<table>.parquet`` may be one file or a folder of files.
    """
    # By default a file that is a week older than the newest one read is passed over.
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return reader.option("recursiveFileLookup", "true").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def arrivals(spark: SparkSession, root: str, tables: dict[str, list[str]],
             max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the rows of several raw tables, with the columns named for each.

    ``clave`` ties rows that are worked out together: sale lines have their sale's id, other rows their own.
    """
    streams = [
        read_stream(spark, root, table, max_files_per_trigger).select(
            F.lit(table).alias("tabla"), F.col("venta_id" if table == "detalle_venta" else "id").alias("clave"),
            "id", *columns)
        for table, columns in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


class Known:
    """The rows of a micro-batch, with the earlier rows of the keys that it names."""

    def __init__(self, rows: DataFrame, size: int):
        self.rows, self.size = rows, size

    def distinct(self, table: str, columns: list[str]) -> DataFrame:
        """Distinct rows of one table by id, each with the ``batch`` that first brought it."""
        rows = self.rows.where(F.col("tabla") == table).select("clave", "id", "batch", *columns)
        return by_key(rows, "clave", self.size).groupBy("clave", "id").agg(
            F.min("batch").alias("batch"), *[F.first(c).alias(c) for c in columns])


def store_arrivals(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> Known:
    """Store the rows of a micro-batch; return them with the earlier rows of their keys."""
    here = f"{path}/batch={batch_id}"
    batch.write.mode("overwrite").parquet(here)
    schema = T.StructType(batch.schema.fields + [T.StructField("batch", T.LongType())])
    stored = spark.read.schema(schema).parquet(path)
    new = stored.where(F.col("batch") == batch_id)
    if batch_id > 0:
        # Ids mostly ascend with time, so the range lets the scan pass over most earlier files.
        first, last = new.agg(F.min("clave"), F.max("clave")).first()
        earlier = stored.where((F.col("batch") < batch_id) & F.col("clave").between(first, last))
        new = new.unionByName(earlier.join(new.select("clave"), "clave", "left_semi"))
    return Known(new, stored_bytes(spark, here))


def delta_sink(spark: SparkSession, path: str, deltas: Callable[[Known, int], DataFrame]):
    """foreachBatch writer: stores the batch's rows and writes its deltas (both overwrite)."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        known = store_arrivals(spark, batch, batch_id, f"{base}/arrived")
        deltas(known, batch_id).write.mode("overwrite").parquet(f"{base}/deltas/batch={batch_id}")
    return write


def read_deltas(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All deltas written so far (empty before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_available(query_builder) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- materials

MOVEMENT = ["material_id", "tipo_movimiento", "cantidad"]

MATERIAL_DELTA = T.StructType([
    T.StructField("material_id", T.LongType()),
    T.StructField("entradas", D18_2),
    T.StructField("salidas", D18_2),
])


def material_deltas(known: Known, batch_id: int) -> DataFrame:
    """What the movements that came with this batch add to and take from each material."""
    new = known.distinct("movimiento_material", MOVEMENT).where(F.col("batch") == batch_id)
    t = F.col("tipo_movimiento")
    return new.where(t.isin("entrada", "salida")).groupBy("material_id").agg(
        F.sum(F.when(t == "entrada", F.col("cantidad")).otherwise(F.lit(0))).cast(D18_2).alias("entradas"),
        F.sum(F.when(t == "salida", F.col("cantidad")).otherwise(F.lit(0))).cast(D18_2).alias("salidas"))


def start_material_stock(spark: SparkSession, root: str, checkpoint: str, sink: str,
                         max_files_per_trigger: int | None = None):
    rows = arrivals(spark, root, {"movimiento_material": MOVEMENT}, max_files_per_trigger)
    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(delta_sink(spark, sink, material_deltas)))


def material_stock_view(spark: SparkSession, materials: DataFrame, sink: str) -> DataFrame:
    d = read_deltas(spark, f"{sink}/deltas", MATERIAL_DELTA).groupBy("material_id").agg(
        F.sum("entradas").alias("entradas"), F.sum("salidas").alias("salidas"))
    m = materials.select(F.col("id").alias("material_id"), "stock_actual").join(d, "material_id", "left")
    e = F.coalesce("entradas", F.lit(0)).cast(D18_2)
    s = F.coalesce("salidas", F.lit(0)).cast(D18_2)
    return m.select("material_id", e.alias("entradas"), s.alias("salidas"),
                    (F.col("stock_actual") + e - s).cast(D18_2).alias("stock"))


# ---------------------------------------------------------------- sales

SALE_LINE = ["producto_id", "cantidad", "precio_unitario", "subtotal"]


def counted_sale_lines(known: Known, batch_id: int, header: list[str] | None = None) -> DataFrame:
    """Sale lines that count from this batch on, with the ``header`` columns of their sale.

    A line counts from the batch that brings the later of the two, the line
    or its header.  A header that comes before any line of its sale gives a
    row without a product and with zero amount, so sales without lines still
    show up with a total of 0.
    """
    headers = known.distinct("venta", header or []).withColumnRenamed("batch", "desde").drop("id")
    lines = known.distinct("detalle_venta", SALE_LINE).where(F.col("cantidad") > 0)
    amount = F.coalesce(F.col("subtotal").cast(D18_2),
                        (F.col("cantidad") * F.col("precio_unitario")).cast(D18_2))
    lines = lines.select("clave", "batch", "producto_id", F.col("cantidad").cast("long").alias("cantidad"),
                         (amount * 100).cast("long").alias("cents"))
    both = headers.join(lines, "clave", "left").where(F.greatest("desde", "batch") == batch_id)
    return both.select(F.col("clave").alias("venta_id"), *(header or []), "producto_id",
                       F.coalesce("cantidad", F.lit(0)).alias("cantidad"),
                       F.coalesce("cents", F.lit(0)).alias("cents"))


SALE_TOTAL_DELTA = T.StructType([
    T.StructField("venta_id", T.LongType()),
    T.StructField("cents", T.LongType()),
])


def sale_total_deltas(known: Known, batch_id: int) -> DataFrame:
    return counted_sale_lines(known, batch_id).groupBy("venta_id").agg(F.sum("cents").cast("long").alias("cents"))


def start_sale_totals(spark: SparkSession, root: str, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None):
    rows = arrivals(spark, root, {"venta": [], "detalle_venta": SALE_LINE}, max_files_per_trigger)
    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(delta_sink(spark, sink, sale_total_deltas)))


def sale_totals_view(spark: SparkSession, sink: str) -> DataFrame:
    d = by_key(read_deltas(spark, f"{sink}/deltas", SALE_TOTAL_DELTA), "venta_id",
               stored_bytes(spark, f"{sink}/deltas"))
    return d.groupBy("venta_id").agg(
        (F.sum("cents").cast(D18_2) / 100).cast(D18_2).alias("total_venta"))


PRODUCT_DELTA = T.StructType([
    T.StructField("producto_id", T.LongType()),
    T.StructField("producido", T.LongType()),
    T.StructField("vendido", T.LongType()),
])


BATCH = ["producto_id", "cantidad_producida"]


def sold_deltas(known: Known, batch_id: int) -> DataFrame:
    sold = counted_sale_lines(known, batch_id).where(F.col("producto_id").isNotNull())
    return sold.groupBy("producto_id").agg(
        F.lit(0).cast("long").alias("producido"), F.sum("cantidad").cast("long").alias("vendido"))


def made_deltas(known: Known, batch_id: int) -> DataFrame:
    made = known.distinct("produccion", BATCH).where(F.col("batch") == batch_id)
    return made.groupBy("producto_id").agg(
        F.sum("cantidad_producida").cast("long").alias("producido"), F.lit(0).cast("long").alias("vendido"))


def start_product_stock(spark: SparkSession, root: str, checkpoint: str, sink: str,
                        max_files_per_trigger: int | None = None):
    """Two queries: sold units (sales) and produced units (batches)."""
    sales = arrivals(spark, root, {"venta": [], "detalle_venta": SALE_LINE}, max_files_per_trigger)
    sold = (sales.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/sold")
            .foreachBatch(delta_sink(spark, f"{sink}/sold", sold_deltas)))
    batches = arrivals(spark, root, {"produccion": BATCH}, max_files_per_trigger)
    made = (batches.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/made")
            .foreachBatch(delta_sink(spark, f"{sink}/made", made_deltas)))
    return sold, made


def product_stock_view(spark: SparkSession, products: DataFrame, sink: str) -> DataFrame:
    d = read_deltas(spark, f"{sink}/sold/deltas", PRODUCT_DELTA).unionByName(
        read_deltas(spark, f"{sink}/made/deltas", PRODUCT_DELTA))
    agg = d.groupBy("producto_id").agg(F.sum("producido").alias("p"), F.sum("vendido").alias("v"))
    j = products.select(F.col("id").alias("producto_id")).join(agg, "producto_id", "left")
    p = F.coalesce("p", F.lit(0)).cast("long")
    v = F.coalesce("v", F.lit(0)).cast("long")
    return j.select("producto_id", p.alias("producido"), v.alias("vendido"),
                    (p - v).cast("long").alias("cantidad_disponible"))


# ---------------------------------------------------------------- cash

CASH_DELTA = T.StructType([
    T.StructField("fecha", T.DateType()),
    T.StructField("ingresos", T.LongType()),
    T.StructField("egresos", T.LongType()),
])


def cash_deltas(known: Known, batch_id: int) -> DataFrame:
    """Daily cash income (cash-sale lines, once their header is known) and outgo.

    A cash sale opens its day's session even without lines, and every
    distinct expense adds to its day's outgo.  Amounts are in cents.
    """
    sales = counted_sale_lines(known, batch_id, ["fecha", "tipo_venta_id"]).where(F.col("tipo_venta_id") == 1)
    income = sales.select("fecha", F.col("cents").alias("ingresos"), F.lit(0).cast("long").alias("egresos"))
    expenses = known.distinct("gasto", ["fecha", "monto"]).where(F.col("batch") == batch_id)
    outgo = expenses.select("fecha", F.lit(0).cast("long").alias("ingresos"),
                            (F.col("monto") * 100).cast("long").alias("egresos"))
    return income.unionByName(outgo).where(F.col("fecha").isNotNull()).groupBy("fecha").agg(
        F.sum("ingresos").cast("long").alias("ingresos"), F.sum("egresos").cast("long").alias("egresos"))


def start_cash_sessions(spark: SparkSession, root: str, checkpoint: str, sink: str,
                        max_files_per_trigger: int | None = None):
    rows = arrivals(spark, root, {
        "venta": ["fecha", "tipo_venta_id"], "detalle_venta": SALE_LINE, "gasto": ["fecha", "monto"],
    }, max_files_per_trigger)
    return (rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(delta_sink(spark, sink, cash_deltas)))


def cash_sessions_view(spark: SparkSession, sink: str) -> DataFrame:
    d = read_deltas(spark, f"{sink}/deltas", CASH_DELTA).groupBy("fecha").agg(
        F.sum("ingresos").alias("i"), F.sum("egresos").alias("e"))
    return d.select(
        "fecha",
        (F.col("i").cast(D18_2) / 100).cast(D18_2).alias("total_ingresos"),
        (F.col("e").cast(D18_2) / 100).cast(D18_2).alias("total_egresos"),
    )
