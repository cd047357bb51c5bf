"""Keeps the weekly open-book report current as monthly deliveries of snapshot rows arrive.

All new deliveries are reduced to one row per delivery, deal and week in one pass
and stored as partitions of a change table; the stored snapshots are the reduction
of the deliveries in the log.  A second pass follows each deal and week through the
deliveries and sums, per delivery and week, what it added to the open book.  Each
delivery then updates the report for the weeks it changed from these few sums, so
its rows are not read again by later ones.  The log is written last; a delivery in
it is not taken again, and one that was cut short gives the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaline.operators import merge, openbook
from quotaline.sources import lake
from quotaline.sources.exports import read_export

LAYER = "silver"
KEYS = ["deal_id", "snapshot_date"]
MEASURES = ["open_deals", "open_amount", "weighted_amount", "commit_amount", "best_case_amount"]
LOG = (
    "delivery_month date, rows_received bigint, keys_added bigint, keys_changed bigint, weeks_updated bigint, "
    "latest_week date, open_amount decimal(38,2)"
)


def _names(tag: str) -> dict[str, str]:
    return {k: f"delivered_{k}_{tag}" for k in ("changes", "quarantine", "effects", "report", "log")}


def _store(df: DataFrame, name: str, partition: str) -> None:
    """Replace the partitions that ``df`` has rows for; its tasks should hold few partition values each."""
    if lake.table_exists(df.sparkSession, LAYER, name):
        lake.overwrite_partitions(df, lake.table_name(LAYER, name))
    else:
        lake.replace_table(df, LAYER, name, partition_by=[partition], rebalance=False)


def _merged_apart(rows: DataFrame) -> DataFrame:
    """Every delivery merged by itself.

    Rows are dealt out once, by delivery and a share of the deals, so a task
    merges and then writes few deliveries.
    """
    shares = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    dealt = rows.withColumn("share", F.pmod(F.xxhash64("deal_id"), F.lit(shares))).repartition("delivery_month", "share")
    return merge.merge_snapshots(dealt, apart=("delivery_month", "share")).drop("share")


def _taken(spark: SparkSession, tag: str) -> list[dt.date]:
    """Months of the deliveries in the log."""
    name = _names(tag)["log"]
    if not lake.table_exists(spark, LAYER, name):
        return []
    return [r[0] for r in lake.read_table(spark, LAYER, name).select("delivery_month").collect()]


def delivered_snapshots(spark: SparkSession, tag: str) -> DataFrame:
    """The merged snapshot table of all deliveries so far."""
    changes = lake.read_table(spark, LAYER, _names(tag)["changes"])
    return merge.merge_snapshots(changes.filter(F.col("delivery_month").isin(_taken(spark, tag))))


def weekly_report(spark: SparkSession, tag: str) -> DataFrame:
    """The weekly open-book report as last updated; a week without open deals has no row."""
    return lake.read_table(spark, LAYER, _names(tag)["report"]).filter("open_deals IS NOT NULL")


def delivery_effects(changes: DataFrame, taken: list[dt.date], new: list[dt.date]) -> DataFrame:
    """Per delivery of ``new`` and week: rows added and changed in the stored snapshots, and by how much the open book moved.

    The deliveries of ``new`` come after those ``taken``, oldest first.
    """
    month = F.col("delivery_month")
    weeks = changes.filter(month.isin(new)).select("snapshot_date").distinct()
    known = changes.filter(month.isin(taken + new)).join(weeks, "snapshot_date", "left_semi") if taken else changes.filter(month.isin(new))
    # The winning row by the merge rule: latest load, then larger amount, then any.
    row = F.struct("loaded_at", "amount", "stage", "forecast_category", "close_date", "owner_id")
    turn = Window.partitionBy(*KEYS).orderBy(F.when(month.isin(new), month).asc_nulls_first())
    states = known.select(
        "delivery_month", "snapshot_date",
        F.max(row).over(turn.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max(row).over(turn.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    ).filter(month.isin(new))
    differs = ~F.col("before").dropFields("loaded_at").eqNullSafe(F.col("after").dropFields("loaded_at"))
    # A changed row leaves the book as it was and enters it as it is.
    moves = F.array(F.struct(F.lit(-1).alias("way"), F.col("before").alias("row")), F.struct(F.lit(1).alias("way"), F.col("after").alias("row")))
    moved = states.filter(F.col("before").isNull() | differs).select(
        "delivery_month", "snapshot_date", F.col("before").isNull().alias("is_new"), F.explode(moves).alias("m")
    ).filter("m.row IS NOT NULL").select("delivery_month", "snapshot_date", "is_new", "m.way", "m.row.*")
    # Closed deals count as added or changed too, so one pass over the moves gives both the counts and the book.
    book = openbook.weekly_open_book_history(moved, by=("delivery_month", "is_new", "way"), over_all=(F.count("*").alias("moves"),))
    entered = F.when(F.col("way") == 1, F.col("moves")).otherwise(0)
    return book.groupBy("delivery_month", "snapshot_date").agg(
        F.sum(F.when(F.col("is_new"), entered).otherwise(0)).alias("added"),
        F.sum(F.when(F.col("is_new"), 0).otherwise(entered)).alias("changed"),
        *[F.sum(F.col(c) * F.col("way")).cast(book.schema[c].dataType).alias(c) for c in MEASURES],
    )


def take_delivery(spark: SparkSession, month: dt.date, received: int, taken: list[dt.date], tag: str) -> None:
    """Bring the report up to date for the weeks that the delivery of ``month`` changed, and enter it in the log."""
    names = _names(tag)
    effects = lake.read_table(spark, LAYER, names["effects"]).filter(F.col("delivery_month").isin([*taken, month]))
    # One row per week of the calendar.
    weeks = effects.filter(F.col("delivery_month") == F.lit(month)).select("snapshot_date", "added", "changed").collect()
    if weeks or not lake.table_exists(spark, LAYER, names["report"]):
        book = effects.filter(F.col("snapshot_date").isin([w.snapshot_date for w in weeks])).groupBy("snapshot_date").agg(
            *[F.sum(c).cast(effects.schema[c].dataType).alias(c) for c in MEASURES]
        )
        report = book.select("snapshot_date", *[F.when(F.col("open_deals") > 0, F.col(c)).alias(c) for c in MEASURES])
        _store(report, names["report"], "snapshot_date")
    latest = weekly_report(spark, tag).orderBy(F.desc("snapshot_date")).select("snapshot_date", "open_amount").first() or (None, None)
    entry = (month, received, sum(w.added for w in weeks), sum(w.changed for w in weeks), len(weeks), *latest)
    log = spark.createDataFrame([entry], LOG).coalesce(1)
    if lake.table_exists(spark, LAYER, names["log"]):
        log.write.insertInto(lake.table_name(LAYER, names["log"]))
    else:
        lake.replace_table(log, LAYER, names["log"])


def refresh_report(snapshots: DataFrame, tag: str) -> DataFrame:
    """Take the monthly deliveries in ``snapshots`` that are not in the log, oldest first, and return the log.

    Rows without a time of loading count as delivered in January 1970.
    """
    spark, names = snapshots.sparkSession, _names(tag)
    day = F.floor(F.coalesce(F.unix_seconds("loaded_at"), F.lit(0)) / 86400).cast("int")
    rows = snapshots.withColumn("delivery_month", F.trunc(F.date_from_unix_date(day), "month"))
    taken = _taken(spark, tag)
    received = {r[0]: r[1] for r in rows.groupBy("delivery_month").count().collect() if r[0] not in taken}
    if new := sorted(received):
        rows = rows.filter(F.col("delivery_month").isin(new))
        _store(_merged_apart(rows), names["changes"], "delivery_month")
        _store(merge.snapshot_quarantine(rows), names["quarantine"], "delivery_month")
        changes = lake.read_table(spark, LAYER, names["changes"])
        _store(delivery_effects(changes, taken, new), names["effects"], "delivery_month")
    for month in new:
        take_delivery(spark, month, received[month], taken, tag)
        taken.append(month)
    return lake.read_table(spark, LAYER, names["log"])


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly delivery changed in the stored snapshots and in the weekly open-book report."""
    return refresh_report(read_export(spark, data_dir, "deals_snapshot"), lake.source_tag(data_dir))
