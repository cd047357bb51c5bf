"""Incremental load of the merged snapshot table, in whatever order rows arrive.

Rows are told apart by cells: a snapshot week and the day a row was loaded.  A
log keeps, for every cell that a completed run has taken, the number of its rows
and two sums of their hashes.  A run reads the cells that do not match the log,
reduces them to one row per deal and week and stores them as a partition of a
change table.  The stored table is the reduction of all changes with the merge
rule (latest load wins, ties by larger amount), which equals merging the whole
input: rows read again collapse, so a run cut short is simply repeated.  The
log is written only after the rows are stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.operators import merge
from quotaline.plans.sql_common import MERGED, with_ctes
from quotaline.sources import lake
from quotaline.sources.exports import read_export

LAYER = "silver"
# Runs whose changes are kept apart before they are merged into one partition.
MOST_RUNS = 20
CELL = {"week": "snapshot_date", "loaded_day": "floor(unix_seconds(loaded_at) / 86400)"}


def _names(tag: str) -> dict[str, str]:
    return {k: f"snapshot_{k}_{tag}" for k in ("deltas", "cells_done", "load_quarantine")}


def _store_run(df: DataFrame, name: str, run: str) -> None:
    out = df.withColumn("load_run", F.lit(run))
    if lake.table_exists(df.sparkSession, LAYER, name):
        lake.overwrite_partitions(out, lake.table_name(LAYER, name))
    else:
        lake.replace_table(out, LAYER, name, partition_by=["load_run"], rebalance=False)


def _cells(snapshots: DataFrame) -> DataFrame:
    """Rows and content of every cell; few, as they grow with the calendar and not with the rows."""
    def total(*columns: str) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("decimal(38,0)")

    columns = merge.SNAPSHOT_COLUMNS
    return snapshots.groupBy(*[F.expr(c).alias(n) for n, c in CELL.items()]).agg(
        F.count("*").alias("n"), total(*columns).alias("h1"), total(*columns[::-1]).alias("h2")
    )


def stored_snapshots(spark: SparkSession, tag: str) -> DataFrame:
    """The merged snapshot table as stored by the incremental loads of feed ``tag``."""
    deltas = lake.read_table(spark, LAYER, _names(tag)["deltas"])
    return merge.merge_snapshots(deltas.select(*merge.SNAPSHOT_COLUMNS))


def quarantined_snapshots(spark: SparkSession, tag: str) -> DataFrame:
    """The different rows of feed ``tag`` that have no deal or no week, with the reason."""
    return lake.read_table(spark, LAYER, _names(tag)["load_quarantine"]).drop("load_run").distinct()


def compact_changes(spark: SparkSession, tag: str) -> None:
    """Merge the changes of all runs so far into one partition; a stop leaves either form, both read the same."""
    merged = stored_snapshots(spark, tag).withColumn("load_run", F.lit("merged"))
    lake.replace_table(merged, LAYER, _names(tag)["deltas"], partition_by=["load_run"], rebalance=False)


def load_increment(snapshots: DataFrame, tag: str, most_runs: int = MOST_RUNS) -> DataFrame:
    """Take every row of ``snapshots`` that no completed run has taken and return the stored table."""
    spark, names = snapshots.sparkSession, _names(tag)
    cells = _cells(snapshots)
    if lake.table_exists(spark, LAYER, names["cells_done"]):
        done = lake.read_table(spark, LAYER, names["cells_done"])
        known = [cells[c].eqNullSafe(done[c]) for c in cells.columns]
        cells = cells.join(done, known, "left_anti")
    open_cells = cells.collect()
    if open_cells or not lake.table_exists(spark, LAYER, names["deltas"]):
        # Named by its content, so a retry replaces what a stopped run has stored.
        run = hashlib.sha1(repr(sorted(map(str, open_cells))).encode()).hexdigest()[:16]
        taken = spark.createDataFrame(open_cells, cells.schema)
        here = [F.expr(c).eqNullSafe(F.col(f"open.{n}")) for n, c in CELL.items()]
        new = snapshots.join(F.broadcast(taken.select(*CELL).distinct().alias("open")), here, "left_semi")
        _store_run(merge.snapshot_quarantine(new), names["load_quarantine"], run)
        _store_run(merge.merge_snapshots(new), names["deltas"], run)
        if lake.table_exists(spark, LAYER, names["cells_done"]):
            taken.coalesce(1).write.insertInto(lake.table_name(LAYER, names["cells_done"]))
        else:
            lake.replace_table(taken.coalesce(1), LAYER, names["cells_done"])
        deltas = lake.read_table(spark, LAYER, names["deltas"])
        if deltas.select("load_run").distinct().count() > most_runs:
            compact_changes(spark, tag)
    return stored_snapshots(spark, tag)


def snapshot_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly arrived snapshot rows of the feed in ``data_dir`` and return the stored table."""
    snaps = read_export(spark, data_dir, "deals_snapshot")
    return load_increment(snaps, lake.source_tag(data_dir))


# SQL statement of the stored table once every row has been loaded (DuckDB dialect).


SNAPSHOT_INCREMENTAL_LOAD_SQL = with_ctes(MERGED) + "SELECT * FROM merged"
