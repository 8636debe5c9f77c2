"""Session-level settings the jobs rely on.

Output tables and streaming checkpoints live under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a fresh private folder, so
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Sessions tuned for the jobs: AQE re-plans joins and coalesces partitions at
# run time, and splits skewed join partitions (one customer or product can
# hold a large share of all sale lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitions are sized by bytes, not counts: scans split files at
    # spark.sql.files.maxPartitionBytes (128 MB by default) and AQE merges
    # small shuffle partitions and splits skewed ones, so tasks fit in
    # executor memory whatever the volume; shuffle.partitions is only the
    # upper bound AQE starts from (set it to a few times the cluster's cores).
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication and join state grows with the data; RocksDB
    # keeps it off the JVM heap and spills to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "ebanista",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests).

    ``shuffle_partitions`` stays at the cluster's setting unless given.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``.  When it is unset on a local session,
    a new private folder is made and registered as the checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            current = os.path.dirname(current.rstrip("/"))
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FOLDERS:
        folder = tempfile.mkdtemp(prefix="ebanista-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FOLDERS[key] = folder
    return _LOCAL_FOLDERS[key]


_LOCAL_FOLDERS: dict[str, str] = {}
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Steps that run Python on executors (Pandas UDFs, stateful stream folds)
    pickle functions by module, so executors need the package: it is zipped
    on the driver and distributed with ``addPyFile``.
    """
    import zipfile

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    base = work_dir(spark)
    local_base = base[5:] if base.startswith("file:") else base
    if "://" in local_base or not os.path.isdir(local_base):
        local_base = tempfile.mkdtemp(prefix="ebanista-py-")
    target = os.path.join(local_base, f"ebanista-{key}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
