"""Hand-built cases with odd rows: ties, nulls, zero prices, calendar corners."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import cliente, day, linea, producto, venta, write_raw
from ebanista.functions.columns import blank_sub, div
from ebanista.functions.text import repair_text
from ebanista.jobs.common import marts, staged
from ebanista.operators.dedup import latest_by_key
from ebanista.plans import ledgers as L
from ebanista.plans import measures as M
from ebanista.plans import periods as P
from ebanista.plans import quality as Q
from ebanista.sources.raw import SchemaMismatch, read_source
from ebanista.sources.sinks import read_table, write_table

D = Decimal


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A tiny shop: three products, four sales over a year boundary, odd lines."""
    folder = str(tmp_path_factory.mktemp("shop"))
    tables = {
        "producto": [producto(1, "Ropero", "465", "760", "730"), producto(2, "Cómoda", "240", "480"),
                     producto(3, "Gratis", "10", "0", "0")],
        "cliente": [cliente(1, "CLIENTES VARIOS"), cliente(2, "Taller Sur", tipo=2, documento="20123456789"),
                    cliente(2, "Taller Sur SAC", tipo=2, documento="20123456789",
                            updated=dt.datetime(2025, 6, 1)),
                    cliente(3, "Sin fecha", updated=None)],
        "venta": [venta(10, "2025-12-29", 1), venta(11, "2026-01-03", 2, tipo=2),
                  venta(11, "2026-01-03", 2, tipo=2), venta(12, "2024-02-29", 9),
                  venta(13, "2026-01-04", 1)],
        "detalle_venta": [
            linea(100, 10, 1, 2, "760"),            # 1520 revenue, cost 930, margin 590
            linea(100, 10, 1, 2, "760"),            # exact repeat: counts once
            linea(101, 11, 2, 1, "480", None),      # subtotal missing: filled as 480
            linea(102, 11, 3, 1, "0"),              # zero price: pct_margen 0
            linea(103, 12, 2, 3, "100.01", "300.02"),
            linea(104, 99, 1, 1, "760"),            # unknown sale: dropped from the fact
            linea(105, 13, 1, -1, "760"),           # negative quantity stays in the fact
        ],
        "gasto": [{"id": 1, "fecha": day("2025-12-01"), "categoria_id": 1, "anio": None, "mes": None,
                   "monto": D("100.00")}],
        "categoria_gasto": [{"id": 1, "nombre": "Alquiler", "tipo": "fijo"}],
    }
    return write_raw(spark, folder, tables)


def test_fact_ventas_rounding_and_grain(spark, shop):
    f = {r.detalle_venta_id: r for r in marts(spark, shop).fact_ventas.collect()}
    assert set(f) == {100, 101, 102, 103, 105}
    assert f[100].subtotal == D("1520.00") and f[100].costo_total == D("930.00")
    assert f[100].margen_bruto == D("590.00") and f[100].pct_margen == D("38.82")
    assert f[101].subtotal == D("480.00")
    assert f[102].pct_margen == D("0.00") and f[102].margen_bruto == D("-10.00")
    assert f[105].cantidad == -1
    assert f[100].tiempo_key == 20251229


def test_dim_tiempo_calendar_corners(spark, shop):
    t = {r.fecha: r for r in marts(spark, shop).dim_tiempo.collect()}
    assert t[dt.date(2025, 12, 29)].semana_anio == 1 and t[dt.date(2025, 12, 29)].anio == 2025
    assert t[dt.date(2024, 2, 29)].mes_nombre == "February"
    sunday = t[dt.date(2026, 1, 4)]
    assert sunday.dia_semana_num == 0 and sunday.dia_semana_nombre == "Sunday"


def test_latest_customer_wins_and_null_cursor_loses(spark):
    rows = [(1, "a", dt.datetime(2025, 1, 1)), (1, "b", dt.datetime(2025, 2, 1)), (1, "c", None),
            (2, "x", None)]
    df = spark.createDataFrame(rows, "id long, v string, updated_at timestamp")
    got = {r.id: r.v for r in latest_by_key(df, "id", "updated_at").collect()}
    assert got == {1: "b", 2: "x"}


def test_customer_type_and_unknown_customer(spark, shop):
    rows = M.monthly_margin_by_customer_type(marts(spark, shop)).collect()
    by = {(r.anio, r.mes, r.tipo_cliente): r for r in rows}
    assert by[(2026, 1, "Mayorista")].total_ventas == D("480.00")
    assert (2024, 2, None) in by
    assert by[(2024, 2, None)].total_ventas == D("300.02")


def test_sale_totals_ignore_non_positive_lines(spark, shop):
    got = {r.venta_id: r.total_venta for r in L.sale_totals(staged(spark, shop)).collect()}
    assert got == {10: D("1520.00"), 11: D("480.00"), 12: D("300.02"), 13: D("0.00")}


def test_ratio_and_blank_rules(spark):
    df = spark.createDataFrame([(None, 2.0), (1.0, None), (1.0, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(div("a", "b")).collect()]
    assert got == [None, 0.0, 0.0, 1.5]
    df = spark.createDataFrame([(None, None), (None, 2), (5, None)], "a int, b int")
    assert [r[0] for r in df.select(blank_sub("a", "b")).collect()] == [None, -2, 5]


def test_mojibake_repair(spark):
    # Made-up damaged names for the test.
    df = spark.createDataFrame([("CÃ³moda",), ("Ã\u0091andÃº",), ("plain ascii",), (None,)], "t string")
    got = [r[0] for r in df.select(repair_text(repair_text("t"))).collect()]
    assert got == ["Cómoda", "Ñandú", "plain ascii", None]


def test_schema_mismatch_fails(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "id long, nombre string")
    bad.write.parquet(f"{tmp_path}/categoria_gasto.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, "categoria_gasto", str(tmp_path))
    wrong_type = spark.createDataFrame([("1", "x", "fijo")], "id string, nombre string, tipo string")
    wrong_type.write.mode("overwrite").parquet(f"{tmp_path}/categoria_gasto.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, "categoria_gasto", str(tmp_path))


def test_versioned_sink_replaces_table(spark, tmp_path):
    folder = f"{tmp_path}/t"
    write_table(spark.range(3), folder)
    write_table(spark.range(5), folder)
    assert read_table(spark, folder).count() == 5


def test_cash_close_restarts_after_gap(spark):
    s = spark.createDataFrame(
        [(day("2026-03-01"), D("100.00"), D("50.00")), (day("2026-03-02"), D("0.00"), D("30.00")),
         (day("2026-03-05"), D("10.00"), D("0.00"))],
        "fecha date, total_ingresos decimal(18,2), total_egresos decimal(18,2)")
    got = {r.fecha: (r.saldo_inicial, r.saldo_final) for r in L.cash_close(s).collect()}
    assert got[day("2026-03-01")] == (D("2000.00"), D("2050.00"))
    assert got[day("2026-03-02")] == (D("2050.00"), D("2020.00"))
    assert got[day("2026-03-05")] == (D("2000.00"), D("2010.00"))


def test_prior_month_rolls_january_back(spark, shop):
    rows = {(r.anio, r.mes): r for r in P.prior_month_comparison(marts(spark, shop)).collect()}
    jan = rows[(2026, 1)]
    assert jan.venta_mes_anterior == D("1520.00")
    assert jan.total_ventas == D("-280.00")
    assert jan.kpi == "▼" and jan.kpi_color == "Red"


def test_quarantine_names_sorted_and_distinct(spark, shop):
    rows = {(r.tabla, r.id): r.reglas for r in Q.rule_quarantine(staged(spark, shop)).collect()}
    assert rows[("detalle_venta", 105)] == ["cantidad_positiva"]


def test_kpi_titles_spanish_months(spark, shop):
    r = P.kpi_titles(marts(spark, shop)).collect()[0]
    assert r.titulo_anual == "2026 VS 2025"
    assert r.titulo_mensual == "enero 2026 VS diciembre 2025"


def test_expense_period_filled(spark, shop):
    g = staged(spark, shop).gasto.collect()[0]
    assert (g.anio, g.mes) == (2025, 12)


def test_plans_avoid_python_udfs_and_read_only_needed_columns(spark, shop):
    plan = M.monthly_margin_by_customer_type(marts(spark, shop))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "observaciones" not in plan


def test_month_key_filter_reaches_scan(spark, shop):
    f = marts(spark, shop).fact_ventas.where(F.col("tiempo_key") > 20260000)
    plan = f._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def test_approximate_ticket_within_two_percent(spark, data_dir):
    from ebanista.jobs import analytics

    root = f"{data_dir}/sf0.001"
    approx = {(r.anio, r.mes): r for r in analytics.approx_ticket_by_month(spark, root).collect()}
    exact = {(r.anio, r.mes): r for r in analytics.sales_measures_by_month(spark, root).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        if e.ticket_promedio:
            assert abs(approx[k].ticket_promedio - e.ticket_promedio) <= 0.02 * abs(e.ticket_promedio)


def test_summary_filters_reach_only_their_own_measures(spark, data_dir):
    from ebanista.jobs.common import marts
    from ebanista.plans.semantic import summarize

    m = marts(spark, f"{data_dir}/sf0.001")
    only = {"dim_categoria_gasto.tipo_gasto": ["variable"]}
    alone = summarize(m, ["total_gastos"], filters=only).first().total_gastos
    both = summarize(m, ["total_gastos", "gastos_fijos"], filters=only).first()
    assert both.total_gastos == alone
    assert both.gastos_fijos == summarize(m, ["gastos_fijos"], filters=only).first().gastos_fijos


def test_summary_groups_are_checked_against_all_measures(spark, data_dir):
    from ebanista.jobs.common import marts
    from ebanista.plans.semantic import summarize

    m = marts(spark, f"{data_dir}/sf0.001")
    fixed = summarize(m, ["gastos_fijos"]).first().gastos_fijos
    rows = summarize(m, ["total_ventas", "gastos_fijos"], ["dim_producto.nombre"],
                     {"dim_categoria_gasto.tipo_gasto": ["variable"]}).collect()
    assert len(rows) > 1 and {r.gastos_fijos for r in rows} == {fixed}


def test_summary_groups_by_keys_of_one_fact_only(spark, data_dir):
    from ebanista.jobs.common import marts
    from ebanista.plans.semantic import summarize

    m = marts(spark, f"{data_dir}/sf0.001")
    rows = summarize(m, ["gastos_pct_ventas"], by=["dim_producto.nombre"])
    assert rows.count() > 1


def test_code_dimensions_cover_unnamed_codes(spark, tmp_path):
    from ebanista.jobs import warehouse
    from ebanista.sources.schemas import RAW_SCHEMAS

    for table, column in (("venta", "tipo_venta_id"), ("produccion", "destino_id")):
        schema = RAW_SCHEMAS[table]
        rows = [tuple(code if f.name == column else None for f in schema.fields) for code in (1, 9, 9, None)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    sales = {r.tipo_venta_id: r.tipo_venta for r in warehouse.dim_tipo_venta(spark, str(tmp_path)).collect()}
    assert sales == {1: "Contado", 2: "Crédito", 9: None}
    made = {r.destino_id: r.destino for r in warehouse.dim_destino_prod(spark, str(tmp_path)).collect()}
    assert set(made) == {1, 2, 3, 4, 5, 9} and made[9] is None and made[1] == "Stock + pedidos"
