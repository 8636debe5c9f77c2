"""Warehouse jobs: staging, dimensions, facts, calendars and the full build.

Fact and dimension jobs write their table (a new version under the work
folder) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.jobs.common import (
    marts, output_dir, staged, write_and_read,
)
from ebanista.operators.parts import by_key
from ebanista.plans import marts as W
from ebanista.plans import quality as Q
from ebanista.plans.staging import KEY_NAMES
from ebanista.sources.raw import RawTables
from ebanista.sources.schemas import SOURCE_TABLES
from ebanista.sources.sinks import write_table, write_tables


def mart_layout(df: DataFrame, name: str) -> DataFrame:
    """Facts are written sorted by date key within each file (a local sort, no
    shuffle), so Parquet row-group statistics let period filters skip data."""
    return df.sortWithinPartitions("tiempo_key") if name.startswith("fact_") else df


def _mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    m = marts(spark, root)
    return write_and_read(mart_layout(getattr(m, name), name), spark, root, "marts", name)


def dim_tiempo(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_tiempo")


def dim_producto(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_producto")


def dim_cliente(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_cliente")


def dim_material(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_material")


def dim_proveedor(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_proveedor")


def dim_usuario(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_usuario")


def dim_categoria_gasto(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_categoria_gasto")


def _code_dimension(spark: SparkSession, root: str, name: str, codes: DataFrame, used: DataFrame) -> DataFrame:
    """Write a dimension of catalogue codes; a code in use without a name gets a row with a null name."""
    key, label = codes.columns
    named = F.broadcast(codes.select(F.col(key).alias("__key"), label))  # one row per catalogue code
    every = codes.select(key).union(used.where(F.col(key).isNotNull()).select(key)).distinct()
    rows = every.join(named, F.col(key) == F.col("__key"), "left").select(key, label)
    return write_and_read(rows, spark, root, "marts", name)


def dim_destino_prod(spark: SparkSession, root: str) -> DataFrame:
    return _code_dimension(spark, root, "dim_destino_prod", W.dim_destino_prod(spark),
                           RawTables(spark, root).produccion)


def dim_tipo_venta(spark: SparkSession, root: str) -> DataFrame:
    return _code_dimension(spark, root, "dim_tipo_venta", W.dim_tipo_venta(spark), RawTables(spark, root).venta)


def fact_ventas(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fact_ventas")


def fact_produccion(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fact_produccion")


def fact_inventario(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fact_inventario")


def fact_gastos(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fact_gastos")


def dense_calendar(spark: SparkSession, root: str) -> DataFrame:
    return W.dense_calendar(marts(spark, root).dim_tiempo)


def period_axes(spark: SparkSession, root: str) -> DataFrame:
    return W.period_axes(marts(spark, root).dim_tiempo)


def staging_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write one staging table per source; report each table's row count."""
    st = staged(spark, root)
    paths = write_tables({
        name: (getattr(st, name), output_dir(spark, root, "staging", name)) for name in KEY_NAMES})
    return _counts(spark, paths)


def source_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land a full snapshot of every source table; report stored row counts.

    Each table is read with its declared schema (a missing or mistyped column
    fails the job) and written whole, repeats and old versions included.
    """
    raw = RawTables(spark, root)
    paths = write_tables({
        name: (raw[name], output_dir(spark, root, "raw", name)) for name in SOURCE_TABLES})
    return _counts(spark, paths)


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each written table (a metadata-only scan of its files)."""
    return _union([
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), F.col("filas").cast("long"))
        for name, path in paths.items()])


BUILT_MARTS = (
    "dim_tiempo", "dim_producto", "dim_cliente", "dim_material", "dim_proveedor",
    "dim_categoria_gasto", "fact_ventas", "fact_produccion", "fact_inventario", "fact_gastos",
)


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Staging, then dimensions, then facts, then the data tests.

    The marts are built from the written staging tables (which also cuts
    the lineage back to the raw files), and each mart is replaced as a whole
    and registered as a temporary view ``marts_<name>``.  The data tests run
    on the current source rows; their failure counts are written next to the
    marts without stopping the build.
    """
    st = staged(spark, root)
    staging_paths = write_tables({
        name: (getattr(st, name), output_dir(spark, root, "staging", name)) for name in KEY_NAMES})
    for name, path in staging_paths.items():
        # Staged tables are cached properties: the stored copy replaces the
        # plan, so every mart below reads the written staging table.
        st.__dict__[name] = spark.read.parquet(path)
    # Sales are joined to their lines again from storage, in parts that keep their size as the tables grow.
    for name in ("venta", "detalle_venta"):
        st.__dict__[name] = by_key(st.__dict__[name], "venta_id", st.raw.size("detalle_venta"))
    m = W.Marts(st)
    paths: dict[str, str] = {}
    # Each layer is complete before the next one starts.
    for layer in ("dim_", "fact_"):
        written = write_tables({
            name: (mart_layout(getattr(m, name), name), output_dir(spark, root, "marts", name))
            for name in BUILT_MARTS if name.startswith(layer)})
        paths |= written
        for name, path in written.items():
            m.__dict__[name] = spark.read.parquet(path)
    write_table(Q.check_failure_counts(st), output_dir(spark, root, "audit", "data_tests"))
    rows = []
    for name in BUILT_MARTS:
        stored = spark.read.parquet(paths[name])
        stored.createOrReplaceTempView(f"marts_{name}")
        rows.append(stored.agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), F.col("filas").cast("long")))
    return _union(rows)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
