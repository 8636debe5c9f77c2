"""Accounts are opened once, and posting payments writes every table that it names."""

from __future__ import annotations

import pytest

from ebanista.jobs import credit
from ebanista.jobs.common import output_dir
from ebanista.sources import sinks
from fixtures import D, day, linea, producto, venta, write_raw


def pago(i, cliente, fecha, monto):
    return {"id": i, "cliente_id": cliente, "fecha": day(fecha), "monto": D(monto)}


@pytest.fixture()
def tables():
    """Made up for the test: two credit sales of customer 1 and payments that close, exceed or miss them."""
    return {
        "producto": [producto(1, "Silla", "10", "100")],
        "venta": [venta(1, "2025-01-01", 1, 2), venta(2, "2025-01-02", 1, 2), venta(3, "2025-01-02", 2, 1)],
        "detalle_venta": [linea(1, 1, 1, 1, "100"), linea(2, 2, 1, 1, "50"), linea(3, 3, 1, 1, "70")],
        "pago_cliente": [pago(1, 1, "2025-02-01", "120"), pago(2, 1, "2025-02-02", "20"), pago(2, 1, "2025-02-02", "20"),
                         pago(3, 2, "2025-02-02", "5"), pago(4, 1, "2025-02-03", "0")],
    }


def test_payments_are_posted_and_reported(spark, scratch, tables):
    root = write_raw(spark, scratch, tables)
    found = {r.pago_id: (r.venta_id, r.aplicado, r.saldo) for r in credit.receivable_payments(spark, root).collect()}
    assert found == {1: (1, 100, 0), 2: (2, 20, 30), 3: (None, 0, None)}

    def written(name):
        return sinks.read_table(spark, output_dir(spark, root, "operational", name)).collect()

    assert [(r.pago_id, r.regla) for r in written("pago_apartado")] == [(4, "monto_positivo")]
    assert {r.venta_id: (r.saldo_pendiente, r.estado) for r in written("saldo_cuenta")} == {1: (0, "pagado"), 2: (30, "parcial")}
    assert [tuple(r) for r in written("informe_pagos")] == [(1, 5, 1, 20)]


def test_accounts_are_opened_once(spark, scratch, tables, monkeypatch):
    root = write_raw(spark, scratch, tables)
    folder = output_dir(spark, root, "operational", "cuenta_por_cobrar")

    def stop(*_):
        raise RuntimeError("stopped after writing the rows, before recording them")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_text", stop)
        with pytest.raises(RuntimeError):
            credit.open_receivables(spark, root)
    assert sinks.read_appended(spark, folder) is None
    first = sorted(r.venta_id for r in credit.open_receivables(spark, root).collect())
    listed = sinks.read_text(spark, f"{folder}/_PARTS")
    assert first == [1, 2] == sorted(r.venta_id for r in credit.open_receivables(spark, root).collect())
    assert sinks.read_text(spark, f"{folder}/_PARTS") == listed

    tables["venta"].append(venta(4, "2025-03-01", 2, 2))
    tables["detalle_venta"].append(linea(4, 4, 1, 1, "10"))
    write_raw(spark, scratch, tables)
    assert sorted(r.venta_id for r in credit.open_receivables(spark, root).collect()) == [1, 2, 4]
