"""Tables of which a load rewrites only some parts, and daily figures that any run of days is answered from."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ebanista.jobs import loads, operations
from ebanista.jobs.common import output_dir
from ebanista.plans import activity
from ebanista.sources.schemas import RAW_SCHEMAS
from ebanista.sources.sinks import read_parts, replace_parts
from fixtures import TS, cliente, linea, venta, write_raw


def files(spark, folder, column, values=None):
    stored = read_parts(spark, folder, column, values)
    return set() if stored is None else set(stored.inputFiles())


def test_reload_leaves_other_years_alone(spark, scratch):
    tables = {"venta": [venta(1, "2024-05-01"), venta(2, "2025-05-01"), venta(3, "2025-06-01")],
              "detalle_venta": [linea(1, 1, 1, 1, "5"), linea(2, 2, 1, 1, "5"), linea(3, 3, 1, 1, "5"), linea(4, 9, 1, 1, "5")]}
    root = write_raw(spark, scratch, tables)

    def years():
        return {r.anio: (r.ventas, r.lineas) for r in loads.sales_year_reload(spark, root).collect()}

    folder = output_dir(spark, root, "reload", "venta_anual")
    assert years() == {2024: (1, 1), 2025: (2, 2), None: (0, 1)}
    before = files(spark, folder, "anio", [2024])
    # Sale 3 is gone, and the sale of the line without one has come in.
    tables["venta"][2:] = [venta(9, "2025-07-01"), venta(10, "2025-07-02")]
    tables["detalle_venta"].pop(2)
    write_raw(spark, scratch, tables)
    assert years() == years() == {2024: (1, 1), 2025: (3, 2)}
    assert before and files(spark, folder, "anio", [2024]) == before
    lines = read_parts(spark, output_dir(spark, root, "reload", "detalle_venta_anual"), "anio")
    assert sorted(r.id for r in lines.collect()) == [1, 2, 4]


def test_parts_without_new_rows_are_emptied(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, parte string")
    replace_parts(rows, scratch, "parte")
    replace_parts(rows.where("id = 1"), scratch, "parte", ["a", "b"])
    assert sorted(r.id for r in read_parts(spark, scratch, "parte").collect()) == [1, 3]
    with pytest.raises(ValueError):
        replace_parts(rows, scratch, "parte", ["a"])
    assert read_parts(spark, scratch, "parte", ["b"]) is None


def test_small_sync_rewrites_few_parts(spark, scratch):
    folder = f"{scratch}/cliente.parquet"

    def sync(people, age_in_days=0):
        known = set(os.listdir(folder)) if os.path.isdir(folder) else set()
        data = [tuple(p.get(f.name) for f in RAW_SCHEMAS["cliente"]) for p in people]
        spark.createDataFrame(data, RAW_SCHEMAS["cliente"]).coalesce(1).write.mode("append").parquet(folder)
        when = time.time() - age_in_days * 86400
        for name in set(os.listdir(folder)) - known:
            os.utime(f"{folder}/{name}", (when, when))
        return {r.id: r.nombre for r in loads.customer_current_state(spark, scratch).collect()}

    assert len(sync([cliente(i, f"C{i}") for i in range(300)])) == 300
    parts = output_dir(spark, scratch, "current", "cliente_partes")
    before = files(spark, parts, "parte")
    later = TS + dt.timedelta(days=1)
    found = sync([cliente(7, "newer", updated=later), cliente(8, "older", updated=TS - dt.timedelta(days=1))])
    assert (found[7], found[8], len(found)) == ("newer", "C8", 300)
    after = files(spark, parts, "parte")
    assert 0 < len(before - after) <= 2
    assert sync([cliente(9, "late file", updated=later)], age_in_days=30)[9] == "late file"


def test_blocks_cover_each_period_once(spark):
    spans = [(a, a + n) for a in (-5, 0, 1, 255, 20000, 20223) for n in (0, 1, 2, 30, 90, 365, 1500)]
    rows = spark.createDataFrame(spans, "a long, b long").select("a", "b", activity.blocks_between(F.col("a"), F.col("b")).alias("p"))
    for r in rows.collect():
        days = [d for p in r.p for d in range(p.bloque << p.nivel, (p.bloque + 1) << p.nivel)]
        assert sorted(days) == list(range(r.a, r.b))
        assert len(r.p) <= 16 + (r.b - r.a) // 256


def test_active_customers_match_a_plain_count(spark, scratch):
    sales = [("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-31", 1), ("2024-03-01", 3), ("2025-02-01", 1)]
    root = write_raw(spark, scratch, {
        "venta": [venta(i, d, c) for i, (d, c) in enumerate(sales)], "detalle_venta": [linea(i, i, 1, 1, "10") for i in range(4)]})
    found = operations.active_customers(spark, root).collect()
    assert len(found) == 3 * 398
    for r in found:
        within = [(i, c) for i, (d, c) in enumerate(sales) if 0 <= (r.fecha - dt.date.fromisoformat(d)).days < r.dias]
        total, people = sum(10 for i, _ in within if i < 4), len({c for _, c in within})
        assert (r.clientes, r.total_ventas) == (people, total)
        assert r.venta_por_cliente == pytest.approx(total / people if people else 0)
