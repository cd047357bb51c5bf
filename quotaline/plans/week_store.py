"""Stored weekly summaries of the open book, kept current week by week, and the answers they give."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.operators import week_summaries as ops
from quotaline.plans import inputs
from quotaline.sources import lake

LAYER = "gold"


def store_week_summaries(merged: DataFrame, name: str) -> DataFrame:
    """Bring the stored summaries in line with ``merged``, writing only weeks whose open deals have changed.

    Each week is a partition.  A week that has no open deals any more keeps an
    empty partition row and is left out of the result.
    """
    spark, rows = merged.sparkSession, ops.open_rows(merged)
    now = ops.week_contents(rows)
    stored = lake.table_exists(spark, LAYER, name)
    if stored:
        was = lake.read_table(spark, LAYER, name).select("snapshot_date", F.col("content").alias("was"))
        now = now.join(was, "snapshot_date", "full").filter(~F.col("content").eqNullSafe(F.col("was"))).drop("was")
    # One row per changed week of the calendar.
    changed = now.collect()
    if changed or not stored:
        weeks = spark.createDataFrame(changed, "snapshot_date date, content string")
        new = weeks.join(ops.week_summaries(rows.join(F.broadcast(weeks), "snapshot_date", "left_semi")), "snapshot_date", "left")
        if stored:
            lake.overwrite_partitions(new, lake.table_name(LAYER, name))
        else:
            lake.replace_table(new, LAYER, name, partition_by=["snapshot_date"])
    return lake.read_table(spark, LAYER, name).filter("content IS NOT NULL")


def date_range_summary(spark: SparkSession, data_dir: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Open deals and amount quantiles of each range of weeks; by default from each quarter to itself and each later one."""
    name = f"week_summaries_{lake.source_tag(data_dir)}"
    summaries = store_week_summaries(inputs.merged_snapshots(spark, data_dir), name)
    if ranges is None:
        ranges = ops.quarter_ranges([r[0] for r in summaries.select("snapshot_date").collect()])
    return ops.summarise_ranges(summaries, ranges)
