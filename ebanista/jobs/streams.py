"""Streaming balance jobs.

Each job runs its streaming queries over every file available under the
source folder (``availableNow``), then returns the balance read from the
delta sink.  Checkpoints and sinks live under the shared work folder, so a
rerun resumes from the checkpoint: files already processed are not read
again, and the balances stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebanista.jobs.common import output_dir
from ebanista.jobs.credit import open_receivables
from ebanista.sources.raw import RawTables
from ebanista.streaming import accounts as A
from ebanista.streaming import balances as B


# Version of the streaming query shapes.  A checkpoint only fits the query
# that wrote it, so a changed query starts a new checkpoint and sink.
STREAM_VERSION = 3


def _places(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = output_dir(spark, root, "streams", f"{name}-v{STREAM_VERSION}")
    return f"{base}/checkpoint", f"{base}/sink"


def material_stock_stream(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, sink = _places(spark, root, "material_stock")
    B.run_available(B.start_material_stock(spark, root, checkpoint, sink))
    return B.material_stock_view(spark, RawTables(spark, root).material, sink)


def sale_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, sink = _places(spark, root, "sale_totals")
    B.run_available(B.start_sale_totals(spark, root, checkpoint, sink))
    return B.sale_totals_view(spark, sink)


def product_stock_stream(spark: SparkSession, root: str) -> DataFrame:
    checkpoint, sink = _places(spark, root, "product_stock")
    sold, made = B.start_product_stock(spark, root, checkpoint, sink)
    B.run_available(sold)
    B.run_available(made)
    return B.product_stock_view(spark, RawTables(spark, root).producto, sink)


def cash_session_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash session income and outgo, kept current as sales and expenses arrive."""
    checkpoint, sink = _places(spark, root, "cash_sessions")
    B.run_available(B.start_cash_sessions(spark, root, checkpoint, sink))
    return B.cash_sessions_view(spark, sink)


def account_balances_stream(spark: SparkSession, root: str) -> DataFrame:
    """Balance and status of every account, kept current as customer payments arrive."""
    checkpoint, sink = _places(spark, root, "account_balances")
    accounts = open_receivables(spark, root)
    B.run_available(A.start_account_balances(spark, root, accounts, checkpoint, sink))
    return A.account_balances_view(spark, accounts, sink)
