"""Load jobs write whole tables: accepted rows go on, rejected ones are set aside with the reason."""

from __future__ import annotations

from ebanista.jobs import analytics, loads
from ebanista.jobs.common import output_dir, staged
from ebanista.plans import quality
from ebanista.sources.schemas import RAW_SCHEMAS
from ebanista.sources.sinks import read_table
from fixtures import D, day, linea, producto, venta, write_raw


def written(spark, root, layer, name):
    return read_table(spark, output_dir(spark, root, layer, name))


def test_quarantine_writes_both_sides(spark, scratch):
    root = write_raw(spark, scratch, {
        "producto": [producto(1, "Silla", "10", "100")], "venta": [venta(1, "2025-01-01")],
        "detalle_venta": [linea(1, 1, 1, 1, "5"), linea(2, 1, 1, 0, "5"), linea(2, 1, 1, 0, "5"), linea(3, 1, 1, 0, "-5")]})
    for _ in range(2):
        found = {(r.tabla, r.id): r.reglas for r in analytics.rule_quarantine(spark, root).collect()}
        assert found == {("detalle_venta", 2): ["cantidad_positiva"],
                         ("detalle_venta", 3): ["cantidad_positiva", "precio_no_negativo"]}
        assert [r.id for r in written(spark, root, "accepted", "detalle_venta").collect()] == [1]
        assert sorted(r.id for r in written(spark, root, "quarantine", "detalle_venta").collect()) == [2, 3]


def test_only_resolved_purchases_are_loaded(spark, scratch):
    def compra(i, supplier, material):
        return {"id": i, "fecha": day("2025-01-01"), "proveedor_id": supplier, "material_id": material,
                "cantidad": D(2), "precio_unitario": D(3), "factura_numero": f"F{i}"}

    root = write_raw(spark, scratch, {
        "proveedor": [{"id": 1, "ruc": "R1", "nombre": "P"}, {"id": 2, "nombre": "no tax id"}],
        "material": [{"id": 5, "nombre": "Pino"}], "compra_material": [compra(1, 1, 5), compra(2, 2, 5), compra(3, 1, 9)]})
    found = {r.compra_id: r.motivo for r in loads.purchase_key_resolution(spark, root).collect()}
    assert found == {1: None, 2: "proveedor", 3: "material"}
    [row] = written(spark, root, "operational", "compra_material_resuelta").collect()
    assert (row.compra_id, row.proveedor_id, row.material_id, row.cantidad, row.factura_numero) == (1, 1, 5, 2, "F1")


def test_patched_tables_keep_every_column(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    loads.production_order_update(spark, root)
    loads.customer_insert_missing(spark, root)
    for table, name in (("orden_produccion", "orden_produccion_completada"), ("cliente", "cliente_insertado")):
        assert written(spark, root, "operational", name).columns == RAW_SCHEMAS[table].fieldNames()


def test_rejected_lines_are_found_before_repeats_are_removed(spark, data_dir):
    plan = quality.rejected_rows(staged(spark, f"{data_dir}/sf0.001"), "detalle_venta")._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from the last step to the first.
    assert plan.rindex("Filter") > plan.rindex("Exchange")
