"""Alarms for deals that get stuck in a stage, raised and withdrawn as snapshot rows stream in.

A streaming aggregation keeps the different rows of each deal in Spark's
checkpointed state store and hands on every deal that a micro-batch touched.
The deal's weeks are merged and its stays in each stage found anew, so a late or
correcting row counts like any other.  What differs from the alarms known so far
is stored as that batch's partition of an event table; a replayed batch sees the
same earlier events and replaces its own partition, so no alarm is lost or
raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.operators import merge
from quotaline.operators.history import by_deal
from quotaline.plans.sql_common import MERGED, OPEN_LIST, with_ctes
from quotaline.sources import lake
from quotaline.streaming.common import (
    ensure_sink, run_until_caught_up, snapshot_source, snapshot_stream, stream_checkpoint, write_batch_partition,
)

LAYER = "silver"
ALARM = ["stage", "run_start", "alarm_date", "owner_id", "amount"]


def stall_alarms(merged: DataFrame, min_weeks: int = 8) -> DataFrame:
    """One alarm per continuous stay in an open stage of ``min_weeks`` rows or more, dated by the row that completes them."""
    rows = merged.filter(F.col("stage").isNotNull())
    new = F.coalesce(F.lag("stage").over(by_deal()) != F.col("stage"), F.lit(True)).cast("int")
    numbered = rows.withColumn("new", new).withColumn("run", F.sum("new").over(by_deal().rowsBetween(Window.unboundedPreceding, 0)))
    stay = Window.partitionBy("deal_id", "run").orderBy("snapshot_date")
    return (
        numbered.filter(st.is_open_canonical(F.col("stage")))
        .withColumn("n", F.row_number().over(stay))
        .withColumn("run_start", F.first("snapshot_date").over(stay))
        .filter(F.col("n") == min_weeks)
        .select("deal_id", "stage", "run_start", F.col("snapshot_date").alias("alarm_date"), "owner_id", "amount")
    )


def current_alarms(events: DataFrame) -> DataFrame:
    """Alarms that have been raised and not withdrawn."""
    last = F.max(F.struct("batch_id", "raised", *ALARM)).alias("e")
    latest = events.groupBy("deal_id", F.col("run_start").alias("_stay")).agg(last)
    return latest.filter("e.raised").select("deal_id", *[F.col(f"e.{c}").alias(c) for c in ALARM])


def changed_alarms(found: DataFrame, known: DataFrame, touched: DataFrame) -> DataFrame:
    """Events that turn the ``known`` alarms of the ``touched`` deals into those ``found``."""
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select("deal_id", "run_start", F.struct(*ALARM).alias(name))

    before = packed(known.join(touched, "deal_id", "left_semi"), "old")
    both = packed(found, "new").join(before, ["deal_id", "run_start"], "full").filter(~F.col("new").eqNullSafe(F.col("old")))
    alarm = F.coalesce("new", "old")
    return both.select("deal_id", F.col("new").isNotNull().alias("raised"), *[alarm[c].alias(c) for c in ALARM])


def events_table(source: str) -> str:
    return f"stall_alarm_events_{lake.source_tag(source)}"


def run_stall_alarms(
    spark: SparkSession, source: str, min_weeks: int = 8, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process what has arrived at ``source`` since the last run and return the alarms that stand.

    ``min_weeks`` belongs to the stored events: to change it, start with another source folder or a new lake.
    """
    table = events_table(source)
    rows = snapshot_stream(spark, source, max_files_per_trigger).filter(
        F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    per_deal = rows.groupBy("deal_id").agg(F.collect_set(F.struct(*merge.SNAPSHOT_COLUMNS)).alias("rows"))

    def store(batch: DataFrame, batch_id: int) -> None:
        found = stall_alarms(merge.merge_snapshots(batch.select(F.inline("rows"))), min_weeks)
        earlier = lake.read_table(batch.sparkSession, LAYER, table).filter(F.col("batch_id") < batch_id)
        events = changed_alarms(found, current_alarms(earlier), batch.select("deal_id"))
        write_batch_partition(events, batch_id, LAYER, table)

    schema = spark.createDataFrame(
        [], "deal_id bigint, raised boolean, stage string, run_start date, alarm_date date, owner_id bigint, amount decimal(18,2)"
    ).schema
    stream_id = ensure_sink(spark, LAYER, table, schema)
    query = (
        per_deal.writeStream.outputMode("update")
        .option("checkpointLocation", stream_checkpoint(spark, "stall_alarms", source, stream_id))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return current_alarms(lake.read_table(spark, LAYER, table))


def stall_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals stuck in a stage for eight weekly rows or more, from the snapshot feed in ``data_dir``."""
    return run_stall_alarms(spark, snapshot_source(data_dir))


# SQL statement of the result (DuckDB dialect).


STALL_ALARMS_STREAM_SQL = with_ctes(MERGED) + f"""
, marked AS (SELECT *, CASE WHEN lag(stage) OVER w = stage THEN 0 ELSE 1 END AS new FROM merged WHERE stage IS NOT NULL
  WINDOW w AS (PARTITION BY deal_id ORDER BY snapshot_date)),
runs AS (SELECT *, sum(new) OVER (PARTITION BY deal_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run FROM marked),
numbered AS (SELECT *, row_number() OVER w AS n, min(snapshot_date) OVER w AS run_start FROM runs
  WINDOW w AS (PARTITION BY deal_id, run ORDER BY snapshot_date))
SELECT deal_id, stage, run_start, snapshot_date AS alarm_date, owner_id, amount FROM numbered
WHERE n = 8 AND stage IN {OPEN_LIST}"""
