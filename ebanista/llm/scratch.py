"""Intermediate tables in the folder that the cluster's machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ebanista.config import ship_package, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and return the stored rows.

    Later steps read the files instead of planning ``df`` again, also when an
    executor is lost.  Each call makes a new folder ``llm/<name>-<random>``
    there, which can be removed once the results that came from it are written.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def python_steps(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable where its Python steps run."""
    ship_package(df.sparkSession)
    return df
