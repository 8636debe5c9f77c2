"""Measure, period-comparison and quality jobs over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebanista.jobs.common import marts, output_dir, staged
from ebanista.plans import measures as M
from ebanista.plans import periods as P
from ebanista.plans import quality as Q
from ebanista.plans import views as V
from ebanista.plans.marts import Marts
from ebanista.sources.sinks import write_tables


def monthly_margin_by_customer_type(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_margin_by_customer_type(marts(spark, root))


def sales_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.sales_measures_by_month(marts(spark, root))


def approx_ticket_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.approx_ticket_by_month(marts(spark, root))


def production_measures(spark: SparkSession, root: str) -> DataFrame:
    return M.production_measures(marts(spark, root))


def production_real_margin(spark: SparkSession, root: str) -> DataFrame:
    return M.production_real_margin(marts(spark, root))


def material_flow_measures(spark: SparkSession, root: str) -> DataFrame:
    return M.material_flow_measures(marts(spark, root))


def materials_below_stock(spark: SparkSession, root: str) -> DataFrame:
    return M.materials_below_stock(marts(spark, root))


def products_below_reorder(spark: SparkSession, root: str) -> DataFrame:
    return M.products_below_reorder(marts(spark, root))


def stock_vs_reorder_point(spark: SparkSession, root: str) -> DataFrame:
    return M.stock_vs_reorder_point(marts(spark, root))


def expense_measures_by_month(spark: SparkSession, root: str) -> DataFrame:
    return M.expense_measures_by_month(marts(spark, root))


def month_over_month_change(spark: SparkSession, root: str) -> DataFrame:
    return M.month_over_month_change(marts(spark, root))


def customer_drill(spark: SparkSession, root: str) -> DataFrame:
    return M.customer_drill(marts(spark, root))


def date_drill(spark: SparkSession, root: str) -> DataFrame:
    return M.date_drill(marts(spark, root))


def month_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.month_year_matrix(marts(spark, root))


def month_to_date_sales(spark: SparkSession, root: str) -> DataFrame:
    return P.month_to_date_sales(marts(spark, root))


def prior_year_same_period(spark: SparkSession, root: str) -> DataFrame:
    return P.prior_year_same_period(marts(spark, root))


def prior_month_comparison(spark: SparkSession, root: str) -> DataFrame:
    return P.prior_month_comparison(marts(spark, root))


def prior_full_year(spark: SparkSession, root: str) -> DataFrame:
    return P.prior_full_year(marts(spark, root))


def month_axis_year_curves(spark: SparkSession, root: str) -> DataFrame:
    return P.month_axis_year_curves(marts(spark, root))


def day_axis_month_curves(spark: SparkSession, root: str) -> DataFrame:
    return P.day_axis_month_curves(marts(spark, root))


def kpi_titles(spark: SparkSession, root: str) -> DataFrame:
    return P.kpi_titles(marts(spark, root))


def unique_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.unique_checks(staged(spark, root))


def not_null_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.not_null_checks(staged(spark, root))


def relationship_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.relationship_checks(staged(spark, root))


def accepted_values_checks(spark: SparkSession, root: str) -> DataFrame:
    return Q.accepted_values_checks(staged(spark, root))


def rule_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the rows that break source rules, with the rules' names, and write the accepted rest."""
    st, outputs = staged(spark, root), {}
    for table in Q.ruled_tables():
        accepted, _ = Q.split_by_rules(st, table)
        outputs[table] = (accepted, output_dir(spark, root, "accepted", table))
        outputs[f"{table}:apartadas"] = (Q.rejected_rows(st, table), output_dir(spark, root, "quarantine", table))
    paths = write_tables(outputs)
    return Q.quarantine_report({t: spark.read.parquet(paths[f"{t}:apartadas"]) for t in Q.ruled_tables()})


def source_mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = marts(spark, root)
    return Q.source_mart_reconciliation(m.st, m)


AUDITED_MARTS = (
    "dim_tiempo", "dim_producto", "dim_cliente", "dim_material", "dim_proveedor",
    "dim_categoria_gasto", "fact_ventas", "fact_produccion", "fact_inventario", "fact_gastos",
)


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    m: Marts = marts(spark, root)
    return Q.audit(m.st, {name: getattr(m, name) for name in AUDITED_MARTS})


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """What each user sold, produced and spent per year."""
    return V.user_activity(marts(spark, root))
