"""Load jobs: incremental merges, reloads, key resolution, document split,
text repair and the operational load.  Each writes its target table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.jobs.common import output_dir, staged, write_and_read
from ebanista.operators.merge import append_dedup
from ebanista.plans import ledgers as L
from ebanista.plans import loads as LD
from ebanista.plans.staging import Staged
from ebanista.sources.raw import RawTables
from ebanista.sources.schemas import RAW_SCHEMAS
from ebanista.sources.sinks import read_parts, replace_parts, write_tables
from ebanista.streaming.balances import read_stream, run_available

# Moment at which completed production orders are stamped.
ORDER_UPDATE_AS_OF = "2026-06-01 00:00:00Z"
# Year reloaded by the sales reload job.
RELOAD_YEAR = 2025


# Parts of a current table.  A sync rewrites those that its rows fall into.  The part comes from the hash
# that Spark shuffles by, so that merged rows need no second shuffle before they are written.
CURRENT_PARTS = 64


def merge_feed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Merge the files that a change feed has gained into its current table, and return that table.

    A row counts whenever it arrives: ``updated_at`` only decides which version of a key wins.
    Files are read once; merging a file again, as after a crash, changes nothing.
    """
    folder = output_dir(spark, root, "current", f"{table}_partes")
    part = F.pmod(F.hash("id"), F.lit(CURRENT_PARTS))

    def merge(batch: DataFrame, _: int) -> None:
        touched = [r.parte for r in batch.select(part.alias("parte")).distinct().collect()]
        stored = read_parts(batch.sparkSession, folder, "parte", touched)
        merged = append_dedup(stored, batch, "id", "updated_at")
        replace_parts(merged.withColumn("parte", part), folder, "parte", touched)

    run_available(read_stream(spark, root, table).writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{folder}/_checkpoint"))
    current = read_parts(spark, folder, "parte")
    return spark.createDataFrame([], RAW_SCHEMAS[table]) if current is None else current


def customer_current_state(spark: SparkSession, root: str) -> DataFrame:
    return merge_feed(spark, root, "cliente")


def production_order_current_state(spark: SparkSession, root: str) -> DataFrame:
    return merge_feed(spark, root, "orden_produccion")


def customer_insert_missing(spark: SparkSession, root: str) -> DataFrame:
    out = LD.customer_insert_missing(staged(spark, root))
    stored = write_and_read(out, spark, root, "operational", "cliente_insertado")
    return stored.select("id", "documento", "nombre", "updated_at")


def production_order_update(spark: SparkSession, root: str) -> DataFrame:
    out = LD.production_order_update(staged(spark, root), ORDER_UPDATE_AS_OF)
    stored = write_and_read(out, spark, root, "operational", "orden_produccion_completada")
    return stored.select("id", "estado", "cantidad_producida", "fecha_fin_real", "updated_at")


def sales_year_reload(spark: SparkSession, root: str, year: int = RELOAD_YEAR) -> DataFrame:
    """Reload one year of the stored sales; the files of all other years stay as they are."""
    st = staged(spark, root)
    folders = [output_dir(spark, root, "reload", f"{table}_anual") for table in ("venta", "detalle_venta")]
    for rows, folder in zip(LD.sales_with_year(st), folders):
        if read_parts(spark, folder, "anio") is None:
            replace_parts(rows, folder, "anio")
    headers, lines = (rows.where(F.col("anio") == year) for rows in LD.sales_with_year(st))
    # Lines stored before their header was known have no year; those that get one now leave that part.
    unplaced = read_parts(spark, folders[1], "anio", [None])
    if unplaced is not None:
        rest = unplaced.join(lines.select("id"), "id", "left_anti")
        lines = lines.unionByName(rest.withColumn("anio", F.lit(None).cast("int")))
    replace_parts(headers, folders[0], "anio", [year])
    replace_parts(lines, folders[1], "anio", [year, None])
    return LD.sales_by_year_summary(*[read_parts(spark, folder, "anio") for folder in folders])


def purchase_key_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Load the purchases whose supplier and material are known; all purchases, with the lookup that failed."""
    resolved = LD.purchase_key_resolution(staged(spark, root))
    write_and_read(resolved.where("motivo is null").drop("motivo"), spark, root, "operational", "compra_material_resuelta")
    return resolved.select("compra_id", "proveedor_id", "material_id", "motivo")


def sales_document_split(spark: SparkSession, root: str) -> DataFrame:
    docs = LD.sale_documents(staged(spark, root))
    headers, lines = LD.split_documents(docs)
    write_and_read(headers, spark, root, "operational", "venta_documento")
    return write_and_read(lines, spark, root, "operational", "detalle_documento")


def mojibake_repair(spark: SparkSession, root: str) -> DataFrame:
    """Report repaired values and write repaired copies of the text columns."""
    st = staged(spark, root)
    for table in sorted({t for t, _ in LD.REPAIRED_COLUMNS}):
        write_and_read(LD.repaired_table(st.raw[table], table), spark, root, "repaired", table)
    return LD.mojibake_repair(st)


def operational_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the operational tables: current rows, rule quarantine, generated columns,
    then sale totals and stock balances recomputed from the accepted rows."""
    st = staged(spark, root)
    outputs = {}
    for table in LD.LOADED_TABLES:
        accepted, rejected = LD.operational_split(st, table)
        outputs[table] = (accepted, output_dir(spark, root, "operational", table))
        outputs[f"{table}:rechazos"] = (rejected, output_dir(spark, root, "quarantine", table))
    paths = write_tables(outputs)
    loaded = {t: spark.read.parquet(paths[t]) for t in LD.LOADED_TABLES}
    counts = [LD.load_counts(st, t, loaded[t], spark.read.parquet(paths[f"{t}:rechazos"]))
              for t in LD.LOADED_TABLES]
    # Balances are recomputed from the loaded (accepted) rows only.
    ops = Staged(st.raw.with_tables(loaded))
    write_tables({
        "total_venta": (L.sale_totals(ops), output_dir(spark, root, "operational", "total_venta")),
        "stock_producto_terminado": (L.product_stock(ops),
                                     output_dir(spark, root, "operational", "stock_producto_terminado")),
        "stock_material": (L.material_stock(ops), output_dir(spark, root, "operational", "stock_material")),
    })
    return reduce(DataFrame.unionByName, counts)
