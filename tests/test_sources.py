"""Sources: database reads with the declared schema, full snapshots."""

from __future__ import annotations

import uuid

import pytest

from ebanista.jobs import warehouse
from ebanista.sources.raw import SchemaMismatch, read_source, read_source_jdbc

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.mark.parametrize("table", ["categoria_gasto", "venta"])
def test_jdbc_round_trip_with_partitioned_read(spark, data_dir, table):
    # An in-memory database that lives inside this JVM only.
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    df = read_source(spark, table, f"{data_dir}/sf0.001")
    df.write.format("jdbc").option("url", url).option("dbtable", table).option(
        "driver", DERBY).mode("overwrite").save()
    back = read_source_jdbc(spark, table, url, {"driver": DERBY}, "id", 0, 10**6, 4)
    assert back.schema == df.schema
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_jdbc_missing_column_fails(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    spark.createDataFrame([(1, "x")], "id long, nombre string").write.format("jdbc").option(
        "url", url).option("dbtable", "categoria_gasto").option("driver", DERBY).save()
    with pytest.raises(SchemaMismatch):
        read_source_jdbc(spark, "categoria_gasto", url, {"driver": DERBY})


def test_snapshot_keeps_every_stored_row_and_reruns_the_same(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = {r.tabla: r.filas for r in warehouse.source_ingest(spark, root).collect()}
    again = {r.tabla: r.filas for r in warehouse.source_ingest(spark, root).collect()}
    assert first == again
    assert first["venta"] == spark.read.parquet(f"{root}/venta.parquet").count()


def test_measures_and_builds_see_a_file_added_to_a_partition_folder(spark, data_dir, tmp_path):
    import os

    from ebanista.jobs.common import marts
    from ebanista.sources.schemas import SOURCE_TABLES

    root = str(tmp_path)
    for name in SOURCE_TABLES:
        if name != "detalle_venta":
            os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/detalle_venta.parquet")
    lines.where("id % 2 = 0").write.parquet(f"{root}/detalle_venta.parquet/parte=1")

    def built() -> int:
        return {r.tabla: r.filas for r in warehouse.warehouse_build(spark, root).collect()}["fact_ventas"]

    half = marts(spark, root).fact_ventas.count()
    assert built() == half
    lines.where("id % 2 = 1").write.mode("append").parquet(f"{root}/detalle_venta.parquet/parte=1")
    whole = marts(spark, root).fact_ventas.count()
    assert whole > half and built() == whole


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_change_feed_keeps_rows_that_arrive_late(spark, data_dir, tmp_path, order):
    from ebanista.jobs import loads

    rows = spark.read.parquet(f"{data_dir}/sf0.001/cliente.parquet")
    cut = rows.selectExpr("percentile_approx(updated_at, 0.5)").first()[0]
    early = rows.updated_at < cut
    batches = [rows.where(early), rows.where(~early)]
    folder = f"{tmp_path}/cliente.parquet"
    for k in (*order, order[1]):
        batches[k].write.mode("append").parquet(folder)
        merged = loads.customer_current_state(spark, str(tmp_path))
    expected = loads.customer_current_state(spark, f"{data_dir}/sf0.001")
    assert merged.count() == expected.count() == rows.select("id").distinct().count()
    assert merged.exceptAll(expected).count() == 0
