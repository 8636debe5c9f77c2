"""Jobs over credit sales: the accounts they open, the payments received, and what customers owe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebanista.jobs.common import output_dir, staged, write_and_read
from ebanista.plans import ledgers as L
from ebanista.plans.staging import Staged
from ebanista.sources.sinks import append_rows, read_appended


def stored_accounts(spark: SparkSession, root: str, st: Staged) -> DataFrame:
    """All accounts, after opening one for each credit sale that has none; a rerun adds nothing."""
    folder = output_dir(spark, root, "operational", "cuenta_por_cobrar")
    append_rows(L.open_receivables(st, L.sale_totals(st), read_appended(spark, folder)), folder)
    stored = read_appended(spark, folder)
    return L.open_receivables(st, L.sale_totals(st)).limit(0) if stored is None else stored


def open_receivables(spark: SparkSession, root: str) -> DataFrame:
    """The accounts of all credit sales, as they were opened."""
    return stored_accounts(spark, root, staged(spark, root))


def post_payments(spark: SparkSession, root: str) -> tuple[Staged, DataFrame, DataFrame, DataFrame]:
    """Post all payments received; staged tables, accounts, allocated payments and balances.

    Writes the payments set aside (amounts of 0 or less) with the rule that they break, the allocated
    payments, the balance and status of every account, and a report of the amounts that no account received.
    """
    st = staged(spark, root)
    accounts = stored_accounts(spark, root, st)
    wrong = F.coalesce(F.col("monto") <= 0, F.lit(True))
    write_and_read(st.pago_cliente.where(wrong).withColumn("regla", F.lit("monto_positivo")),
                   spark, root, "operational", "pago_apartado")
    allocated = write_and_read(L.allocate_payments(st.pago_cliente.where(~wrong), accounts),
                               spark, root, "operational", "pago_aplicado")
    balances = write_and_read(L.receivable_balances(accounts, allocated), spark, root, "operational", "saldo_cuenta")
    write_and_read(L.payment_report(allocated), spark, root, "operational", "informe_pagos")
    return st, accounts, allocated, balances


def receivable_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with the account it went to, the part applied and the balance left."""
    return post_payments(spark, root)[2]


def credit_review(spark: SparkSession, root: str, as_of: str = "2026-05-31") -> DataFrame:
    """What each customer owes after all payments, how late, and how far over the credit limit."""
    st, accounts, _, balances = post_payments(spark, root)
    return L.credit_review(st.current("cliente"), accounts, balances, as_of)
