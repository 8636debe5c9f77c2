"""Report pages for a chosen month."""

from __future__ import annotations

from pyspark.sql import functions as F

from ebanista.jobs import reports


def test_expense_page_of_another_month(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    expenses = spark.read.parquet(f"{root}/gasto.parquet").dropDuplicates(["id"])
    by_month = expenses.groupBy(F.year("fecha").alias("year"), F.month("fecha").alias("month")).agg(
        F.sum("monto").alias("total"))
    other = by_month.where("not (year = 2025 and month = 12)").orderBy(F.desc("total")).first()
    page = reports.expense_report(spark, root, other.year, other.month)
    total = page.where("visual = 'tarjetas' and medida = 'total_gastos'").first()
    assert abs(float(total.valor) - float(other.total)) < 0.01
