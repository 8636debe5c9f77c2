"""Report page jobs.  Page parameters default to December 2025 (annual pages
to 2025, the KPI table to 2026)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.jobs.common import marts, output_dir
from ebanista.plans import history as H
from ebanista.plans import reports as R
from ebanista.plans import scorecards as C
from ebanista.plans import semantic as S
from ebanista.sources.sinks import write_tables

REPORT_YEAR, REPORT_MONTH, KPI_YEAR = 2025, 12, 2026


def executive_summary(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                      month: int = REPORT_MONTH) -> DataFrame:
    return R.executive_summary(marts(spark, root), year, month)


def production_report(spark: SparkSession, root: str) -> DataFrame:
    return R.production_report(marts(spark, root))


def inventory_report(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                     month: int = REPORT_MONTH) -> DataFrame:
    return R.inventory_report(marts(spark, root), year, month)


def expense_report(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                   month: int = REPORT_MONTH) -> DataFrame:
    return R.expense_report(marts(spark, root), year, month)


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """The executive, inventory and expense pages of all months, from which any month can be chosen."""
    return H.report_history(marts(spark, root))


def year_comparison(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.year_comparison(marts(spark, root), year)


def year_month_comparison(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                          month: int = REPORT_MONTH) -> DataFrame:
    return R.year_month_comparison(marts(spark, root), year, month)


def kpi_table(spark: SparkSession, root: str, year: int = KPI_YEAR) -> DataFrame:
    return R.kpi_table(marts(spark, root), year)


def report_refresh(spark: SparkSession, root: str, year: int = REPORT_YEAR,
                   month: int = REPORT_MONTH) -> DataFrame:
    """Write every page dataset; return all of them with their page name."""
    pages = R.report_refresh(marts(spark, root), year, month)
    paths = write_tables({page: (df, output_dir(spark, root, "reports", page))
                          for page, df in pages.items()})
    stored = [spark.read.parquet(paths[page]).select(F.lit(page).alias("pagina"), "*")
              for page in pages]
    return reduce(DataFrame.unionByName, stored)


# Measures evaluated by the measure summary job, by month.
SUMMARY_MEASURES = [
    "total_ventas", "total_unidades", "margen_bruto", "pct_margen", "ticket_promedio",
    "unidades_producidas", "costo_produccion", "costo_unitario_real",
    "entradas_material", "salidas_material", "compras_material",
    "total_gastos", "gastos_fijos", "gastos_variables", "gastos_pct_ventas",
]


def measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every measure family of the model by year and month of each fact's date."""
    return S.summarize(marts(spark, root), SUMMARY_MEASURES, ["dim_tiempo.anio", "dim_tiempo.mes"])


def wholesale_product_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Wholesale growth, real margin and stock position per product and year."""
    return C.wholesale_products(marts(spark, root))


def credit_sales_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Credit sales per customer type and month against earlier periods."""
    return C.credit_sales(marts(spark, root))
