"""Shared set-up of the jobs: source bundle and output folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ebanista.plans.marts import Marts
from ebanista.plans.staging import Staged
from ebanista.sources.raw import RawTables
from ebanista.sources.sinks import warehouse_root, write_table


def output_dir(spark: SparkSession, root: str, layer: str, name: str) -> str:
    """Folder of an output table of the sources under ``root``.

    Outputs live under the shared work folder, one subfolder per source
    folder, so runs over different sources never mix.
    """
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{tag}/{layer}/{name}"


def write_and_read(df: DataFrame, spark: SparkSession, root: str, layer: str, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of an output table and return the stored rows.

    Reading the written files back also cuts the lineage of long plans.
    """
    path = write_table(df, output_dir(spark, root, layer, name), partition_by)
    return spark.read.parquet(path)


def staged(spark: SparkSession, root: str) -> Staged:
    """Staged tables, planned from the raw tables under ``root``."""
    return Staged(RawTables(spark, root))


def marts(spark: SparkSession, root: str) -> Marts:
    """The warehouse marts, planned from the raw tables under ``root``."""
    return Marts(staged(spark, root))
