"""Physical plans stay JVM-side and never pair rows without a join key."""

from __future__ import annotations

import pytest

from ebanista.plans.sql import available
from test_reference_sql import job

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")
# Sequential per-customer folds are the one place Python runs on executors.
PYTHON_FOLDS = {"payment_allocation", "receivable_balances", "customer_balances", "receivables_aging"}
# Jobs that write their table return a scan of what they wrote; the plans
# that matter for them are those of the DataFrames they write, checked
# through the query of the same rows (e.g. monthly measures over the facts).
WRITES = {
    "source_ingest", "staging_layer", "warehouse_build", "operational_load", "dim_tiempo",
    "dim_producto", "dim_cliente", "dim_material", "dim_proveedor", "dim_categoria_gasto",
    "fact_ventas", "fact_produccion", "fact_inventario", "fact_gastos", "product_stock",
    "material_stock", "cash_close", "customer_current_state", "production_order_current_state",
    "production_order_update", "sales_year_reload", "purchase_key_resolution",
    "sales_document_split", "material_stock_stream", "sale_totals_stream", "product_stock_stream",
    "cash_session_totals_stream", "open_receivables", "receivable_payments", "credit_review", "account_balances_stream",
}


@pytest.mark.parametrize("name", [n for n in available() if n not in PYTHON_FOLDS | WRITES])
def test_plan_shape(spark, data_dir, name):
    df = job(name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [p for p in FORBIDDEN if p in plan]
    assert not found, f"{name}: {found}"
