"""Balances of customer accounts kept current as payments arrive.

Which account a payment reduces depends on all earlier payments of the customer, and a late
payment takes its place among them by date.  So deltas cannot be added up; each micro-batch
works out the accounts of the customers it names again, from all their payments so far:

- the batch's payments go to ``<sink>/payments/batch=<id>``, in files by a hash of the customer;
- the balances of the accounts of these customers go to ``<sink>/balances/batch=<id>``, and the
  latest row of an account counts.

A batch replayed after a stop writes both folders again, and repeated payments count once by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.operators.dedup import distinct_by_key
from ebanista.plans import ledgers as L
from ebanista.streaming.balances import read_deltas, read_stream

# Folders that the payments of a batch are divided into; a later batch reads only those of its customers.
BUCKETS = 64
PAYMENT = "pago_id long, cliente_id long, fecha date, monto decimal(12,2), batch long, bucket int"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("cliente_id"), F.lit(BUCKETS)).cast("int")


def _post_batch(accounts: DataFrame, sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.col("id").alias("pago_id"), "cliente_id", "fecha", "monto")
        rows = rows.where("monto > 0 and cliente_id is not null").withColumn("bucket", _bucket())
        here = f"{sink}/payments/batch={batch_id}"
        rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(here)
        payments = spark.read.schema(PAYMENT).parquet(f"{sink}/payments")
        customers = payments.where(F.col("batch") == batch_id).select("cliente_id", "bucket").distinct()
        touched = [r.bucket for r in customers.select("bucket").distinct().collect()]
        known = payments.where((F.col("batch") <= batch_id) & F.col("bucket").isin(touched))
        known = distinct_by_key(known.join(customers, ["cliente_id", "bucket"], "left_semi"), "pago_id")
        theirs = accounts.join(customers, "cliente_id", "left_semi")
        balances = L.receivable_balances(theirs, L.allocate_payments(known, theirs))
        balances.write.mode("overwrite").parquet(f"{sink}/balances/batch={batch_id}")
    return write


def start_account_balances(spark: SparkSession, root: str, accounts: DataFrame, checkpoint: str, sink: str,
                           max_files_per_trigger: int | None = None):
    """Stream of the payments under ``root`` against ``accounts``, a stored table."""
    payments = read_stream(spark, root, "pago_cliente", max_files_per_trigger)
    return (payments.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .foreachBatch(_post_batch(accounts, sink.rstrip("/"))))


def account_balances_view(spark: SparkSession, accounts: DataFrame, sink: str) -> DataFrame:
    """Balance and status of every account after the payments received so far."""
    untouched = L.receivable_balances(accounts, accounts.select(
        "venta_id", F.col("monto_total").alias("monto")).limit(0))
    schema = T.StructType(untouched.schema.fields + [T.StructField("batch", T.LongType())])
    latest = read_deltas(spark, f"{sink.rstrip('/')}/balances", schema).unionByName(
        untouched.withColumn("batch", F.lit(-1).cast("long")))
    values = F.struct("monto_total", "pagado", "saldo_pendiente", "estado")
    latest = latest.groupBy("venta_id").agg(F.max_by(values, "batch").alias("now"))
    return latest.select("venta_id", "now.monto_total", "now.pagado", F.col("now.saldo_pendiente").alias("saldo"), "now.estado")
