"""Returns, corrected sale lines and material lists, on small tables, with what the jobs write."""

from __future__ import annotations

from ebanista.jobs import reports, stock
from ebanista.jobs.common import output_dir
from ebanista.sources.sinks import read_table
from fixtures import D, TS, day, linea, producto, venta, write_raw


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def written(spark, root, name):
    return read_table(spark, output_dir(spark, root, "operational", name))


def devolucion(i, linea_id, cantidad, monto):
    return {"id": i, "venta_id": 1, "detalle_venta_id": linea_id, "fecha": day("2025-02-01"), "cantidad": cantidad,
            "monto_reembolsado": D(monto)}


def tables():
    return {
        "producto": [producto(1, "Silla", "10", "100"), producto(2, "Mesa", "20", "200")],
        "venta": [venta(1, "2025-01-01"), venta(2, "2025-01-02"), venta(3, "2025-01-02")],
        "detalle_venta": [linea(1, 1, 1, 3, "100"), linea(1, 1, 1, 3, "100"), linea(2, 1, 2, 1, "200"), linea(3, 2, 2, 2, "200"),
                          linea(4, 3, 9, 1, "5"), linea(5, 99, 1, 1, "100")],
    }


def test_returns_restock_and_refund(spark, scratch):
    returns = [devolucion(1, 1, 2, "150"), devolucion(1, 1, 2, "150"), devolucion(2, None, 1, "7"), devolucion(3, 77, 1, "8"),
               devolucion(4, 4, 1, "5"), devolucion(5, 2, 0, "1000")]
    root = write_raw(spark, scratch, tables() | {"devolucion_venta": returns})
    found = stock.sale_returns(spark, root)
    assert rows(found, *found.columns) == sorted([(1, 1, 2, 150, -1), (2, 0, 0, 0, -3), (None, 3, 3, 20, None)], key=str)
    assert rows(written(spark, root, "devolucion_apartada"), "devolucion_id", "regla") == [(5, "cantidad_positiva")]
    assert rows(written(spark, root, "stock_tras_devoluciones"), "producto_id", "devuelto", "cantidad_disponible") == [
        (1, 2, -1), (2, 0, -3)]


def test_corrections_apply_in_order(spark, scratch):
    root = write_raw(spark, scratch, tables())
    log = spark.createDataFrame([
        (1, 2, "U", 2, 5), (1, 1, "U", 1, 4),   # four chairs, then five tables instead
        (3, 1, "D", None, None), (3, 2, "U", 1, 50),  # nothing happens to a line once it is deleted
        (88, 1, "D", None, None),  # an unknown line
    ], "detalle_venta_id long, orden int, op string, producto_id long, cantidad int")
    found = stock.correct_sales(spark, root, log)
    assert rows(found, "producto_id", "devuelto", "descontado", "neto") == [(1, 7, 4, 3), (2, 2, 5, -3)]
    lines = written(spark, root, "detalle_corregido")
    assert rows(lines, "detalle_venta_id", "producto_id", "cantidad", "subtotal") == [
        (1, 2, 5, 500), (2, 2, 1, 200), (4, 9, 1, 5), (5, 1, 1, 100)]
    assert rows(written(spark, root, "total_corregido"), "venta_id", "total_venta") == [(1, 700), (2, 0)]
    again = stock.correct_sales(spark, root, log.limit(0))
    assert again.count() == 0 and written(spark, root, "detalle_corregido").count() == 5


def test_consumption_and_needs(spark, scratch):
    def lista(i, product, material, units):
        return {"id": i, "producto_id": product, "material_id": material, "cantidad": D(units), "costo_unitario": D("2.50")}

    def orden(i, state, ordered, made):
        return {"id": i, "producto_id": 1, "estado": state, "cantidad_ordenada": ordered, "cantidad_producida": made, "updated_at": TS}

    batch = {"orden_produccion_id": 1, "fecha_produccion": day("2025-03-01"), "costo_materia_prima": D(1), "mano_de_obra": D(1)}
    root = write_raw(spark, scratch, tables() | {
        "material": [{"id": i, "nombre": f"M{i}", "stock_actual": D(1), "stock_minimo": D(0)} for i in (1, 2)],
        # The same material twice, an unknown one, and one of which so little is used that it rounds to nothing.
        "receta_producto": [lista(1, 1, 1, "1.005"), lista(2, 1, 1, "2"), lista(3, 1, 7, "1"), lista(4, 1, 2, "0.0010")],
        "produccion": [batch | {"id": 1, "producto_id": 1, "cantidad_producida": 1, "created_at": TS},
                       batch | {"id": 2, "producto_id": 1, "cantidad_producida": 2}, batch | {"id": 3, "producto_id": 2, "cantidad_producida": 2}],
        "orden_produccion": [orden(1, "en_proceso", 3, 1), orden(2, "planificada", 1, 0), orden(3, "completada", 9, 0), orden(4, "en_proceso", 1, 2)],
    })
    booked = stock.consumption_ledger(spark, root)
    early, late = day("2025-01-01"), day("2025-03-01")
    assert rows(booked, "produccion_id", "receta_id", "fecha", "cantidad", "total_valor") == [
        (1, 1, early, D("1.01"), D("2.53")), (1, 2, early, D("2.00"), D("5.00")),
        (2, 1, late, D("2.01"), D("5.03")), (2, 2, late, D("4.00"), D("10.00"))]
    assert written(spark, root, "consumo_material").count() == 4
    assert rows(stock.material_requirements(spark, root), "material_id", "ordenes", "necesario", "stock", "faltante") == [
        (1, 2, D("9.02"), D("1.00"), D("8.02")), (2, 2, D("0.00"), D("1.00"), D("0.00"))]


def test_history_holds_the_page_of_each_month(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    history = reports.report_history(spark, root).where("(anio, mes) in ((2025, 12), (2024, 3))").collect()
    for page in (reports.executive_summary, reports.inventory_report, reports.expense_report):
        for year, month in ((2025, 12), (2024, 3)):
            alone = {(r.visual, r.grupo, r.medida): r.valor for r in page(spark, root, year, month).collect() if r.valor is not None}
            kept = {(r.visual, r.grupo, r.medida): r.valor for r in history if (r.pagina, r.anio, r.mes) == (page.__name__, year, month)}
            assert alone.keys() == kept.keys() and alone
            assert all(abs(alone[k] - kept[k]) <= 1e-9 * abs(alone[k]) for k in alone)
