"""Large tables are dealt by key into parts that keep their size as the table grows."""

from __future__ import annotations

import re

import pytest

from ebanista.jobs import warehouse
from ebanista.operators import parts
from ebanista.plans import quality
from ebanista.plans.staging import Staged
from ebanista.sources.raw import RawTables
from ebanista.sources.schemas import RAW_SCHEMAS
from fixtures import linea, producto, venta, write_raw


@pytest.fixture()
def sales(spark, tmp_path):
    """Sales with two lines each; their repeated values compress to far less than they take in memory."""
    ids = spark.range(3000)
    for table, key in (("venta", "id"), ("detalle_venta", "id div 2")):
        values = {"id": "id", "venta_id": key, "cantidad": "1"}
        ids.selectExpr(*[f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}"
                         for f in RAW_SCHEMAS[table]]).write.parquet(f"{tmp_path}/{table}.parquet")
    return Staged(RawTables(spark, str(tmp_path)))


def test_parts_follow_the_stored_size(spark, sales, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", sales.raw.size("detalle_venta") // 20)
    dealt = sales.detalle_venta.rdd.getNumPartitions()
    assert dealt >= 20
    assert sales.venta.rdd.getNumPartitions() == dealt
    # Joined where they lie: each side is shuffled once.
    joined = sales.detalle_venta.join(sales.venta.hint("merge"), "venta_id")
    assert joined.count() == 3000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_keys_of_a_relation_are_dealt_by_size(spark, sales, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", sales.raw.size("detalle_venta") // 20)
    monkeypatch.setattr(quality, "RELATIONS", [("detalle_venta", "venta_id", "venta")])
    kept = sales.raw.with_tables({"venta": sales.raw.venta.where("id > 0")})
    missing = quality.relationship_checks(Staged(kept))
    assert sorted((r.hijo_id, r.valor) for r in missing.collect()) == [(0, 0), (1, 0)]
    plan = missing._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(venta_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(dealt) >= 2 and min(dealt) >= 20


def test_build_joins_stored_sales_in_parts_of_their_size(spark, scratch, monkeypatch):
    root = write_raw(spark, scratch, {
        "producto": [producto(1, "Mesa", "5", "10")], "venta": [venta(i, "2024-01-01") for i in range(400)],
        "detalle_venta": [linea(i, i // 2, 1, 1, "10") for i in range(800)]})
    monkeypatch.setattr(parts, "PART_BYTES", RawTables(spark, root).size("detalle_venta") // 20)
    assert {r.tabla: r.filas for r in warehouse.warehouse_build(spark, root).collect()}["fact_ventas"] == 800
    assert len(spark.table("marts_fact_ventas").inputFiles()) >= 20


def test_small_tables_are_left_to_adaptive_execution(sales):
    assert sales.detalle_venta.rdd.getNumPartitions() == 1
