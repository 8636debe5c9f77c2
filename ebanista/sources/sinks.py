"""Writing tables.

Parquet has no in-place update, and a plan must never overwrite a path it is
still reading.  Every write therefore lands in a new version folder
``<root>/<layer>/<table>/v-<stamp>``; a small ``_CURRENT`` file then names the
version readers should use.  A rerun writes a fresh version and switches the
pointer, so a job that dies halfway leaves the previous version in place.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ebanista.config import work_dir


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder that holds written tables: ``root`` or ``<checkpoint dir>/warehouse``."""
    return (root or f"{work_dir(spark)}/warehouse").rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm, fs, hpath = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One step, so that a reader or a crash never meets a missing file.
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(tmp), fs.makeQualified(hpath), overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    name = read_text(spark, f"{table_dir}/_CURRENT")
    return f"{table_dir}/{name}" if name else None


def write_table(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table in ``table_dir``; return its path.

    The previous version stays readable until the new one is complete.
    """
    spark = df.sparkSession
    version = f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    path = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(spark, f"{table_dir.rstrip('/')}/_CURRENT", version)
    return path


def write_tables(tables: dict[str, tuple[DataFrame, str]], workers: int = 4) -> dict[str, str]:
    """Write independent tables concurrently; return each table's version path.

    ``tables`` maps a name to ``(df, table_dir)``.  Each write is its own
    Spark job, submitted from its own thread, so small tables do not wait
    for each other and the cluster stays busy.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = {name: pool.submit(write_table, df, folder) for name, (df, folder) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of a table written by ``write_table``."""
    path = current_version(spark, table_dir.rstrip("/"))
    if path is None:
        raise FileNotFoundError(f"no table written in {table_dir}")
    return spark.read.parquet(path)


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Add ``df`` to the table in ``table_dir``, wholly or not at all.

    The rows land in a folder of their own and count once ``_PARTS`` lists it, so what a
    job wrote before it died is never read.  One job at a time may append.
    """
    spark, base = df.sparkSession, table_dir.rstrip("/")
    part = f"p-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{base}/{part}")
    if spark.read.parquet(f"{base}/{part}").isEmpty():
        return
    listed = read_text(spark, f"{base}/_PARTS")
    write_text(spark, f"{base}/_PARTS", f"{listed},{part}" if listed else part)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The rows of a table written by ``append_rows``; None before the first."""
    base = table_dir.rstrip("/")
    listed = read_text(spark, f"{base}/_PARTS")
    return spark.read.parquet(*[f"{base}/{part}" for part in listed.split(",")]) if listed else None


def _part_folders(spark: SparkSession, base: str) -> dict[str, str]:
    """The version folder that holds each part of a table written by ``replace_parts``."""
    return json.loads(read_text(spark, f"{base}/_FOLDERS") or "{}")


def replace_parts(df: DataFrame, table_dir: str, column: str, values: list | None = None) -> None:
    """Replace the parts of a table that hold ``values`` of ``column``; other parts keep their files.

    ``df`` holds the new rows of these parts, and may leave some of them empty.  Without ``values``, the
    parts that ``df`` has rows for are replaced.  The new files count once ``_FOLDERS`` names them, all
    at the same time, so ``df`` may be planned from the table itself.  One job at a time may write.
    """
    spark, base = df.sparkSession, table_dir.rstrip("/")
    version = f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(column).parquet(f"{base}/{version}")
    _, fs, path = _fs(spark, f"{base}/{version}")
    written = {f.getPath().getName() for f in fs.listStatus(path) if f.isDirectory()}
    replaced = written if values is None else {part_name(column, v) for v in values}
    if not written <= replaced:
        raise ValueError(f"rows of other parts than those to replace: {sorted(written - replaced)}")
    kept = {part: folder for part, folder in _part_folders(spark, base).items() if part not in replaced}
    write_text(spark, f"{base}/_FOLDERS", json.dumps(kept | dict.fromkeys(written, version)))


def part_name(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_parts(spark: SparkSession, table_dir: str, column: str, values: list | None = None) -> DataFrame | None:
    """Rows of a table written by ``replace_parts``, without ``column``: all, or those of some parts; None if none."""
    base = table_dir.rstrip("/")
    wanted = None if values is None else {part_name(column, v) for v in values}
    paths = [f"{base}/{folder}/{part}" for part, folder in _part_folders(spark, base).items()
             if wanted is None or part in wanted]
    return spark.read.parquet(*paths) if paths else None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it is."""
    _, fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder; 0 if there is none."""
    _, fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


__all__ = [
    "warehouse_root", "write_table", "write_tables", "read_table", "current_version", "is_folder", "stored_bytes", "read_text",
    "write_text", "append_rows", "read_appended", "replace_parts", "read_parts",
]
