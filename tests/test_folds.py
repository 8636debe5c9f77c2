"""Sequential rules computed in parallel, checked against a plain Python loop."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ebanista.operators.merge import insert_missing
from ebanista.plans.ledgers import allocate_payments

D = Decimal


def brute_allocation(payments, accounts):
    """Reference: per customer, each payment whole to the oldest open account."""
    by_customer = {}
    for a in sorted(accounts, key=lambda a: (a[2], a[0])):
        by_customer.setdefault(a[1], []).append([a[0], a[3]])
    out = {}
    for p in sorted(payments, key=lambda p: (p[1], p[2], p[0])):
        pago_id, cid, fecha, monto = p
        open_ = [a for a in by_customer.get(cid, []) if a[1] > 0]
        if not open_:
            out[pago_id] = (None, D("0.00"), None)
            continue
        acc = open_[0]
        applied = min(monto, acc[1])
        acc[1] -= applied
        out[pago_id] = (acc[0], applied, acc[1])
    return out


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_payment_allocation_matches_sequential_rule(spark, batch_rows):
    rnd = random.Random(7)
    base = dt.date(2025, 1, 1)
    accounts, payments = [], []
    for vid in range(1, 120):
        cid = rnd.choice([1, 1, 1, 2, 3, 4])  # customer 1 holds half the accounts
        accounts.append((vid, cid, base + dt.timedelta(days=rnd.randint(0, 40)),
                         D(rnd.randint(100, 50000)) / 100))
    for pid in range(1, 150):
        cid = rnd.choice([1, 1, 2, 3, 4, 5])  # customer 5 has no account
        payments.append((pid, cid, base + dt.timedelta(days=rnd.randint(0, 60)),
                         D(rnd.randint(100, 40000)) / 100))
    acc_df = spark.createDataFrame(
        [(v, c, f, m, m) for v, c, f, m in accounts],
        "venta_id long, cliente_id long, fecha_emision date, monto_total decimal(18,2), saldo_pendiente decimal(18,2)")
    pay_df = spark.createDataFrame(payments, "pago_id long, cliente_id long, fecha date, monto decimal(18,2)")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {r.pago_id: (r.venta_id, r.aplicado, r.saldo) for r in allocate_payments(pay_df, acc_df).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_allocation(payments, accounts)


def brute_insert(rows):
    ids, docs, out = set(), set(), []
    for r in sorted(rows, key=lambda r: ((r[2] is not None, r[2]), r[0])):
        rid, doc = r[0], r[1]
        if rid in ids or (doc is not None and doc in docs):
            continue
        ids.add(rid)
        if doc is not None:
            docs.add(doc)
        out.append(r)
    return sorted(out)


def test_insert_missing_matches_first_wins_loop(spark):
    rnd = random.Random(3)
    rows = []
    for n in range(200):
        rid = rnd.randint(1, 60)
        doc = rnd.choice([None, None] + [f"{d:08d}" for d in range(40)])
        rows.append((rid, doc, n if rnd.random() > 0.05 else None))
    rows = list({(r[0], r[2]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "id long, documento string, orden int")
    empty = spark.createDataFrame([], "id long, documento string, orden int")
    got = sorted(tuple(r) for r in insert_missing(empty, df, ["id", "documento"], ["orden", "id"]).collect())
    assert got == brute_insert(rows)


def test_insert_missing_respects_existing_rows(spark):
    target = spark.createDataFrame([(1, "A", 0)], "id long, documento string, orden int")
    batch = spark.createDataFrame([(2, "A", 1), (2, "B", 2), (1, "C", 3)],
                                  "id long, documento string, orden int")
    got = sorted(tuple(r) for r in insert_missing(target, batch, ["id", "documento"], ["orden"]).collect())
    assert got == [(1, "A", 0), (2, "B", 2)]
    assert insert_missing(target, batch, ["id", "documento"], ["orden"]).where(F.col("id") == 2).count() == 1
