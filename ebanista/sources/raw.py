"""Reading the raw operational tables.

``read_source`` reads one named table from a folder of Parquet files (one
``<name>.parquet`` file or directory per table) or through JDBC, always with
the declared schema.  ``RawTables`` is a lazy bundle of the twelve sources
that every plan starts from; a table is only touched when a plan uses it, and
Catalyst prunes its columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ebanista.sources.schemas import RAW_SCHEMAS, SOURCE_TABLES
from ebanista.sources.sinks import stored_bytes


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Fail when a declared column is missing or stored under another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


_CHECKED: set[tuple] = set()


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(path, modification time, length) of a file or folder, from its status."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(hpath)
    return (path, int(status.getModificationTime()), int(status.getLen()))


def read_source(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    The stored schema is compared with the declared one first (a footer read,
    no data scan); the data is then read with the declared schema so that
    every plan sees the same column order and types.  A passed check is
    remembered for the file's path, modification time and size, so a file
    that changes is checked again.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(root, name)
    key = fingerprint(spark, path) + (name,)
    if key not in _CHECKED:
        check_schema(name, spark.read.parquet(path).schema, declared)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_source_jdbc(
    spark: SparkSession,
    name: str,
    url: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read raw table ``name`` from a database with its declared schema.

    With bounds and more than one partition, the read is split into ranges of
    ``partition_column`` so that executors fetch in parallel.
    """
    declared = RAW_SCHEMAS[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    lowered = T.StructType(
        [T.StructField(f.name.lower(), f.dataType, f.nullable) for f in df.schema.fields]
    )
    df = df.toDF(*[f.name for f in lowered.fields])
    check_schema(name, _jdbc_normalised(lowered, declared), declared)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def _jdbc_normalised(found: T.StructType, declared: T.StructType) -> T.StructType:
    """JDBC maps INT to integer and BIGINT to long; accept widening of ids only."""
    want = {f.name: f.dataType for f in declared.fields}
    fields = []
    for f in found.fields:
        t = f.dataType
        if want.get(f.name) == T.LongType() and t == T.IntegerType():
            t = T.LongType()
        fields.append(T.StructField(f.name, t, f.nullable))
    return T.StructType(fields)


class RawTables:
    """The twelve raw source tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, name, self.root)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def size(self, name: str) -> int:
        """Stored bytes of a table."""
        if name not in self._sizes:
            self._sizes[name] = stored_bytes(self.spark, table_path(self.root, name))
        return self._sizes[name]

    @cached_property
    def names(self) -> tuple[str, ...]:
        return SOURCE_TABLES

    def with_tables(self, tables: dict[str, DataFrame]) -> "RawTables":
        """The same sources with some tables replaced (e.g. by loaded copies)."""
        other = RawTables(self.spark, self.root)
        other._cache.update(self._cache)
        other._cache.update(tables)
        return other
