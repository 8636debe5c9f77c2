"""Streams equal the batch result for any split, arrival order and restart."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ebanista.jobs.common import staged
from ebanista.plans import ledgers as L
from ebanista.sources.schemas import RAW_SCHEMAS
from ebanista.streaming import accounts as A
from ebanista.streaming import balances as B


def split_copy(spark, source: str, target: str, table: str, parts: int, order_col: str):
    """Copy a raw table as ``parts`` files, each also holding a few exact repeats."""
    df = spark.read.schema(RAW_SCHEMAS[table]).parquet(f"{source}/{table}.parquet")
    bucket = (F.abs(F.hash(order_col)) % parts)
    folder = f"{target}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        piece = df.where(bucket == i)
        repeats = df.where(bucket == (i + 1) % parts).limit(3)
        piece.unionByName(repeats).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_sale_totals_stream_with_restart(spark, small, tmp_path):
    src = str(tmp_path / "src")
    # Lines are split by line id and headers by sale id, so many lines arrive
    # before their header.
    split_copy(spark, small, src, "venta", 3, "id")
    split_copy(spark, small, src, "detalle_venta", 4, "id")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    B.run_available(B.start_sale_totals(spark, src, ck, sink, max_files_per_trigger=1))
    first = rows(B.sale_totals_view(spark, sink))
    # A restart over the same files changes nothing.
    B.run_available(B.start_sale_totals(spark, src, ck, sink, max_files_per_trigger=1))
    assert rows(B.sale_totals_view(spark, sink)) == first
    assert first == rows(L.sale_totals(staged(spark, small)))


def test_material_stock_stream_late_files(spark, small, tmp_path):
    src = str(tmp_path / "src")
    folder = split_copy(spark, small, src, "movimiento_material", 3, "id")
    os.rename(f"{folder}/part-2", str(tmp_path / "held"))
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    B.run_available(B.start_material_stock(spark, src, ck, sink, max_files_per_trigger=1))
    os.rename(str(tmp_path / "held"), f"{folder}/part-2")
    B.run_available(B.start_material_stock(spark, src, ck, sink, max_files_per_trigger=1))
    materials = spark.read.parquet(f"{small}/material.parquet")
    got = rows(B.material_stock_view(spark, materials, sink))
    assert got == rows(L.material_stock(staged(spark, small)))


def test_product_stock_stream(spark, small, tmp_path):
    src = str(tmp_path / "src")
    split_copy(spark, small, src, "venta", 2, "id")
    split_copy(spark, small, src, "detalle_venta", 2, "venta_id")
    split_copy(spark, small, src, "produccion", 2, "id")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    sold, made = B.start_product_stock(spark, src, ck, sink, max_files_per_trigger=1)
    B.run_available(sold)
    B.run_available(made)
    products = spark.read.parquet(f"{small}/producto.parquet")
    got = rows(B.product_stock_view(spark, products, sink))
    want = rows(L.product_stock(staged(spark, small)).drop("cantidad_reservada", "punto_reorden"))
    assert got == want


def test_cash_session_stream(spark, small, tmp_path):
    src = str(tmp_path / "src")
    split_copy(spark, small, src, "venta", 3, "id")
    split_copy(spark, small, src, "detalle_venta", 2, "id")
    split_copy(spark, small, src, "gasto", 2, "id")
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    B.run_available(B.start_cash_sessions(spark, src, ck, sink, max_files_per_trigger=1))
    st = staged(spark, small)
    want = rows(L.cash_session_totals(st, L.sale_totals(st)))
    assert rows(B.cash_sessions_view(spark, sink)) == want


@pytest.mark.parametrize("parts, last_first", [(1, False), (4, False), (4, True)])
def test_account_balances_stream_with_late_payments(spark, small, tmp_path, parts, last_first):
    src = str(tmp_path / "src")
    folder = split_copy(spark, small, src, "pago_cliente", parts, "id")
    st = staged(spark, small)
    accounts = L.open_receivables(st, L.sale_totals(st)).cache()
    ck, sink = str(tmp_path / "ck"), str(tmp_path / "sink")
    if last_first:
        os.rename(f"{folder}/part-0", str(tmp_path / "held"))
    B.run_available(A.start_account_balances(spark, src, accounts, ck, sink, max_files_per_trigger=1))
    if last_first:
        os.rename(str(tmp_path / "held"), f"{folder}/part-0")
    B.run_available(A.start_account_balances(spark, src, accounts, ck, sink, max_files_per_trigger=1))
    want = L.receivable_balances(accounts, L.allocate_payments(st.pago_cliente.where("monto > 0"), accounts))
    assert rows(A.account_balances_view(spark, accounts, sink)) == rows(want)


def write_rows(spark, folder: str, table: str, part: str, rows: list[dict]) -> None:
    schema = RAW_SCHEMAS[table]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).coalesce(1).write.parquet(
        f"{folder}/{table}.parquet/{part}")


def test_sale_streams_keep_arrived_rows_in_tables(spark, tmp_path):
    """Lines wait for their header, and repeats are known again, without rows in the memory of executors."""
    src, day = str(tmp_path / "src"), date(2026, 3, 1)
    line = {"id": 1, "venta_id": 7, "producto_id": 4, "cantidad": 2, "precio_unitario": Decimal("1.50")}
    write_rows(spark, src, "detalle_venta", "a", [line, {**line, "id": 2, "venta_id": 8}])
    write_rows(spark, src, "venta", "a", [{"id": 8, "fecha": day, "tipo_venta_id": 1}])
    write_rows(spark, src, "produccion", "a", [{"id": 1, "producto_id": 4, "cantidad_producida": 9}])
    write_rows(spark, src, "gasto", "a", [{"id": 8, "fecha": day, "monto": Decimal("5.00")}])
    products = spark.createDataFrame([(4,)], "id long")

    def run():
        places = {n: (str(tmp_path / f"{n}-ck"), str(tmp_path / n)) for n in ("totals", "stock", "cash")}
        started = [B.start_sale_totals(spark, src, *places["totals"]),
                   *B.start_product_stock(spark, src, *places["stock"]),
                   B.start_cash_sessions(spark, src, *places["cash"])]
        for query in started:
            B.run_available(query)
        return (rows(B.sale_totals_view(spark, places["totals"][1])),
                rows(B.product_stock_view(spark, products, places["stock"][1])),
                rows(B.cash_sessions_view(spark, places["cash"][1])))

    three, five = Decimal("3.00"), Decimal("5.00")
    assert run() == ([(8, three)], [(4, 9, 2, 7)], [(day, three, five)])
    write_rows(spark, src, "venta", "b", [{"id": i, "fecha": day, "tipo_venta_id": 1} for i in (7, 8, 9)])
    write_rows(spark, src, "detalle_venta", "b", [line])
    assert run() == ([(7, three), (8, three), (9, Decimal("0.00"))], [(4, 9, 4, 5)], [(day, 2 * three, five)])
    assert not [str(p) for p in tmp_path.glob("*-ck/**/state")]
