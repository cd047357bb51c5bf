"""Weekly open-deal counts and amounts from the snapshot feed, with late rows set aside.

A row is late when it reached the lake more than ``allowed_lateness_days``
after its snapshot day; it is quarantined and only counted.  The rule is a
property of the row itself, so the result does not depend on how rows are
grouped into micro-batches.  Each micro-batch is reduced to the winning on-time
load per deal and week and the number of late rows per week, and stored as its
own partition; the weekly figures are computed from the reduction of all
partitions.

The stream keeps no state between micro-batches, so a batch costs what its own
rows cost, and every on-time row counts however late its week is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.sources import lake
from quotaline.streaming.common import (
    ensure_sink, run_until_caught_up, snapshot_source, snapshot_stream, stream_checkpoint,
    write_batch_partition,
)
from quotaline.plans.sql_common import OPEN_LIST, canon_stage

LAYER = "silver"
PICK = ["loaded_at", "amount", "stage", "forecast_category", "close_date", "owner_id"]


def late_flag(allowed_lateness_days: int):
    """Loaded more than the allowed number of days after 00:00 UTC of the snapshot day (to the microsecond)."""
    day_us = 86400 * 1000000
    snap_midnight = F.unix_date(F.col("snapshot_date")).cast("long") * F.lit(day_us)
    return (F.unix_micros(F.col("loaded_at")) - snap_midnight) > F.lit(allowed_lateness_days * day_us)


def batch_groups(rows: DataFrame) -> DataFrame:
    """Per week and deal the winning on-time load ``s``; per week, without a deal, the number ``late_rows``."""
    late = F.col("late")
    return rows.groupBy("snapshot_date", F.when(~late, F.col("deal_id")).alias("deal_id")).agg(
        F.max(F.when(~late, F.struct(*PICK))).alias("s"), F.count_if(late).alias("late_rows")
    )


def weekly_book(groups: DataFrame) -> DataFrame:
    """Weekly figures from the groups of all micro-batches."""
    on_time = groups.filter("deal_id IS NOT NULL").groupBy("snapshot_date", "deal_id").agg(F.max("s").alias("s"))
    stage = st.canonical_stage(F.col("s.stage"))
    is_open = stage.isin(*st.OPEN_STAGES)
    book = on_time.groupBy("snapshot_date").agg(
        F.count_if(is_open).alias("open_deals"),
        F.coalesce(F.sum(F.when(is_open, F.col("s.amount"))), F.lit(0)).cast("decimal(38,2)").alias("open_amount"),
    )
    late = groups.filter("deal_id IS NULL").groupBy("snapshot_date").agg(F.sum("late_rows").alias("late_rows"))
    return book.join(late, "snapshot_date", "full").select(
        "snapshot_date",
        F.coalesce("open_deals", F.lit(0)).cast("long").alias("open_deals"),
        F.coalesce("open_amount", F.lit(0)).cast("decimal(38,2)").alias("open_amount"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )


def late_rows_table(source: str, allowed_lateness_days: int = 14) -> str:
    """The quarantine table of rows that arrived too late for the weekly book of ``source``."""
    return lake.table_name(LAYER, f"weekly_book_late_rows_{allowed_lateness_days}_{lake.source_tag(source)}")


def run_weekly_book(spark: SparkSession, source: str, allowed_lateness_days: int = 14,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    tag = lake.source_tag(source)
    table = f"weekly_book_batches_{allowed_lateness_days}_{tag}"
    rows = snapshot_stream(spark, source, max_files_per_trigger).filter(
        F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull()
    ).withColumn("late", late_flag(allowed_lateness_days))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch_groups(batch), batch_id, LAYER, table)

    stream_id = ensure_sink(spark, LAYER, table, batch_groups(rows).schema)
    query = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", stream_checkpoint(spark, f"weekly_book_{allowed_lateness_days}", source, stream_id))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    # Late rows themselves are appended to a quarantine table; the file sink's
    # commit log makes each micro-batch land exactly once.
    late_rows = rows.filter(F.col("late")).drop("late")
    quarantine = (
        late_rows.writeStream.outputMode("append")
        .option("checkpointLocation", stream_checkpoint(spark, f"weekly_book_late_{allowed_lateness_days}", source, stream_id))
        .option("path", lake.stream_folder(spark, LAYER, f"weekly_book_late/{stream_id}"))
        .trigger(availableNow=True)
        .toTable(late_rows_table(source, allowed_lateness_days))
    )
    run_until_caught_up(query)
    run_until_caught_up(quarantine)
    return weekly_book(lake.read_table(spark, LAYER, table))


def weekly_book_stream(spark: SparkSession, data_dir: str, allowed_lateness_days: int = 14) -> DataFrame:
    """Weekly open book from the snapshot feed in ``data_dir``, late rows quarantined and counted."""
    return run_weekly_book(spark, snapshot_source(data_dir), allowed_lateness_days)


# SQL statement of the result with default parameters (DuckDB dialect).


WEEKLY_BOOK_STREAM_SQL = f"""
WITH r AS (SELECT *, epoch_us(loaded_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP)) > CAST(14 AS BIGINT) * 86400 * 1000000 AS late
           FROM deals_snapshot WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY deal_id, snapshot_date
        ORDER BY loaded_at DESC, amount DESC NULLS LAST, stage DESC NULLS LAST, forecast_category DESC NULLS LAST,
                 close_date DESC NULLS LAST, owner_id DESC NULLS LAST) AS rn FROM r WHERE NOT late) WHERE rn = 1),
b AS (SELECT snapshot_date, count(*) FILTER (WHERE {canon_stage('stage')} IN {OPEN_LIST}) AS open_deals,
             coalesce(sum(amount) FILTER (WHERE {canon_stage('stage')} IN {OPEN_LIST}), 0) AS open_amount
      FROM m GROUP BY 1),
l AS (SELECT snapshot_date, count(*) AS late_rows FROM r WHERE late GROUP BY 1)
SELECT coalesce(b.snapshot_date, l.snapshot_date) AS snapshot_date, CAST(coalesce(open_deals, 0) AS BIGINT) AS open_deals,
  CAST(coalesce(open_amount, 0) AS DECIMAL(38,2)) AS open_amount, CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows
FROM b FULL JOIN l ON b.snapshot_date = l.snapshot_date"""
