"""Layered table storage: bronze (raw), silver (cleaned) and gold (reports).

Each layer is a database in the session catalog, so tables land in the
cluster's warehouse.  Writes replace whole tables; nothing is appended to a
layer table, so re-running a build leaves the same tables.

Every write goes to a new folder, ``<database>.db/<table>.versions/v<time>``,
and the table is switched to it only when it is complete, so a failed write
leaves the old table as it was.  A session whose catalog does not know a table
(the built-in one forgets them when the application ends) finds the newest
complete folder again.  Older folders stay until ``remove_old_versions`` or
someone else removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")

# Version folders that this run has written, complete or not: the only ones it may remove again.
_written: set[str] = set()


def layer_database(layer: str | None, default: str = "default") -> str:
    """The database of a layer: its trimmed name, or the default when none is given."""
    name = (layer or "").strip()
    return name or default


def table_name(layer: str | None, name: str) -> str:
    return f"{layer_database(layer)}.{name}"


def ensure_layer(spark: SparkSession, layer: str | None) -> str:
    db = layer_database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return db


def replace_table(
    df: DataFrame,
    layer: str | None,
    name: str,
    partition_by: list[str] | None = None,
    bucket_by: tuple[str, int | None] | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Store ``df`` as ``layer.name``, replacing any previous table, and return the stored table.

    ``bucket_by=(column, n)`` stores the rows hash-bucketed on ``column`` in
    ``n`` files, so later joins on that column read the table already
    partitioned and shuffle only the other side (when ``n`` is at least the
    session's shuffle partitions, its value if ``n`` is None).  The returned DataFrame reads the stored
    data with the columns in the order of ``df``.

    ``rebalance=False`` saves the shuffle before a partitioned write; right when
    all rows have the same partition value, as every task then writes one file,
    or when the rows are already dealt out by it.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    full = table_name(layer, name)
    if bucket_by:
        col, n = bucket_by
        n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, col).write.mode("overwrite").format("parquet").bucketBy(n, col).sortBy(col)
    elif partition_by:
        # Adaptive rebalance: rows of one partition value go to as few tasks as
        # the advisory size allows, so each value gets a few right-sized files
        # and a large value is still split across tasks.
        df_out = df.hint("rebalance", *partition_by) if rebalance else df
        writer = df_out.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
    else:
        writer = df.write.mode("overwrite").format("parquet")
    version = f"v{time.time_ns():020d}"
    staged, path = f"{full}_{version}", f"{_versions_folder(spark, layer, name)}/{version}"
    _written.add(path)
    with _marked_in_use(spark, path):
        writer.option("path", path).saveAsTable(staged)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {full}")
    return spark.table(full).select(*df.columns)


def _versions_folder(spark: SparkSession, layer: str | None, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{layer_database(layer)}.db/{name}.versions"


def stream_folder(spark: SparkSession, layer: str | None, name: str) -> str:
    """Where a stream that appends to a table by itself keeps its files, so that later applications find them."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{layer_database(layer)}.db/streams/{name}"


def _folder(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as Hadoop's own object."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _listed(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _folder(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def table_versions(spark: SparkSession, layer: str | None, name: str) -> list[str]:
    """Names of the completely written versions of a table, oldest first."""
    path = _versions_folder(spark, layer, name)
    return [v for v in _listed(spark, path) if v.startswith("v") and "_SUCCESS" in _listed(spark, f"{path}/{v}")]


def _newest_version(spark: SparkSession, layer: str | None, name: str) -> str | None:
    """The last completely written folder of a table."""
    versions = table_versions(spark, layer, name)
    return f"{_versions_folder(spark, layer, name)}/{versions[-1]}" if versions else None


@contextmanager
def _marked_in_use(spark: SparkSession, path: str) -> Iterator[None]:
    """Keep a marker file beside a version folder while a job writes or reads it."""
    folder, version = path.rsplit("/", 1)
    fs, marker = _folder(spark, f"{folder}/_in_use/{version}.{uuid.uuid4().hex}")
    fs.create(marker).close()
    try:
        yield
    finally:
        fs.delete(marker, False)


@contextmanager
def reading(spark: SparkSession, layer: str | None, name: str) -> Iterator[DataFrame]:
    """The current version of a table, which stays as it is and is not removed while the ``with`` block runs.

    A table replaced meanwhile does not change what the block reads.
    """
    read_table(spark, layer, name)
    path = f"{_versions_folder(spark, layer, name)}/{table_version(spark, layer, name)}"
    with _marked_in_use(spark, path):
        yield spark.read.parquet(path)


def remove_old_versions(spark: SparkSession, layer: str | None, name: str, keep: int = 2) -> tuple[int, int]:
    """Remove all but the newest ``keep`` versions of a table; complete versions before and after.

    The current version always stays, and so does one that a job reads or writes.
    What a stopped write left behind goes as well.  Only folders that this run
    has written are removed; ``removable_versions`` lists those of earlier runs.
    """
    path = _versions_folder(spark, layer, name)
    before = len(table_versions(spark, layer, name))
    for version in removable_versions(spark, layer, name, keep):
        if f"{path}/{version}" in _written:
            spark.sql(f"DROP TABLE IF EXISTS {table_name(layer, name)}_{version}")
            fs, folder = _folder(spark, f"{path}/{version}")
            # First no longer complete, so that a clean-up stopped here leaves no half version to be read.
            fs.delete(spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), False)
            fs.delete(folder, True)
            _written.discard(f"{path}/{version}")
    return before, len(table_versions(spark, layer, name))


def removable_versions(spark: SparkSession, layer: str | None, name: str, keep: int = 2) -> list[str]:
    """Versions of a table beyond the newest ``keep`` and leftovers of stopped writes, none of them in use."""
    path, complete = _versions_folder(spark, layer, name), table_versions(spark, layer, name)
    used = {marker.split(".")[0] for marker in _listed(spark, f"{path}/_in_use")}
    if table_exists(spark, layer, name):
        used.add(table_version(spark, layer, name))
    stay = used | set(complete[max(0, len(complete) - max(1, keep)) :])
    return [v for v in _listed(spark, path) if v.startswith("v") and v not in stay]


def read_table(spark: SparkSession, layer: str | None, name: str) -> DataFrame:
    table_exists(spark, layer, name)
    return spark.table(table_name(layer, name))


def table_exists(spark: SparkSession, layer: str | None, name: str) -> bool:
    """Whether the table is there; one that only the warehouse knows is entered in the catalog again."""
    full = table_name(layer, name)
    if spark.catalog.tableExists(full):
        return True
    path = _newest_version(spark, layer, name)
    if path is None:
        return False
    ensure_layer(spark, layer)
    try:
        spark.catalog.createTable(full, path=path, source="parquet")
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):  # a partitioned table that never had a row
            return False
        raise
    if any(c.isPartition for c in spark.catalog.listColumns(full)):
        spark.catalog.recoverPartitions(full)
    return True


def table_version(spark: SparkSession, layer: str | None, name: str) -> str:
    """Name of the folder that holds the table; it changes only when the table is replaced."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(layer, name)}")
    return details.where("col_name = 'Location'").first()["data_type"].rstrip("/").rsplit("/", 1)[-1]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    The configured root is preferred over the per-application folder Spark
    derives from it, so a restarted application finds its stream checkpoints.
    Falls back to a folder in the warehouse when the setting is absent, so
    stream checkpoints always live on shared storage, never on local disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; only when none is set, name one from ``checkpoint_root``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def source_tag(source: str) -> str:
    """Short stable tag of a source location.

    Tables and checkpoints that carry state between runs (merged current
    tables, incremental loads, streams) are named with it, so each source feed
    keeps its own state and two feeds never merge into one table.
    """
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]


def overwrite_partitions(df: DataFrame, full_name: str) -> None:
    """Replace only the partitions of ``full_name`` that ``df`` holds rows for.

    Dynamic partition overwrite is a session setting for ``insertInto``; it is
    switched on for this write only and the previous value restored.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(full_name).columns).write.insertInto(full_name, overwrite=True)
    finally:
        spark.conf.set(key, before)


def replace_tables(
    tables: dict[str, tuple[DataFrame, dict]], layer: str | None, parallelism: int = 4
) -> dict[str, DataFrame]:
    """Replace several independent tables of one layer, submitting their write jobs concurrently.

    ``tables`` maps a table name to ``(df, replace_table keyword arguments)``.
    Spark runs jobs from separate threads side by side, so small writes fill
    executors that one job alone would leave idle.  Each table is still
    replaced whole; after a failure a re-run replaces them all again.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values()))[0].sparkSession
    ensure_layer(spark, layer)

    def write(item):
        name, (df, kwargs) = item
        return name, replace_table(df, layer, name, **kwargs)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(write, tables.items()))
