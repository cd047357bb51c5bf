"""Each deal's most recent weekly state, maintained from the snapshot feed as a stream.

A streaming aggregation keeps, per deal, the row with the latest snapshot
date (then latest load, then larger amount) in Spark's checkpointed state
store.  Each micro-batch emits the deals it changed; they are stored as that
batch's partition of a change table, and the upserted table is the latest
state per deal across batches.  Because the kept state only ever moves
forward in that order, replays and restarts cannot move a deal backwards: a
late row for an older week never replaces a newer week, a correction of the
latest week does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.operators.merge import SNAPSHOT_COLUMNS
from quotaline.sources import lake
from quotaline.streaming.common import (
    ensure_sink, run_until_caught_up, snapshot_source, snapshot_stream, stream_checkpoint,
    write_batch_partition,
)
from quotaline.plans.sql_common import MERGED, with_ctes

LAYER = "silver"
ORDER = ["snapshot_date", "loaded_at", "amount", "stage", "forecast_category", "close_date", "owner_id"]


def _latest_per_deal(df: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in ORDER])
    return df.groupBy("deal_id").agg(F.max(packed).alias("s"))


def _unpack(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            st.canonical_stage(F.col("s.stage")).alias("stage") if c == "stage"
            else st.canonical_category(F.col("s.forecast_category")).alias(c) if c == "forecast_category"
            else F.col("deal_id") if c == "deal_id"
            else F.col(f"s.{c}").alias(c)
            for c in SNAPSHOT_COLUMNS
        ]
    )


def upserted_state(spark: SparkSession, table: str) -> DataFrame:
    changes = lake.read_table(spark, LAYER, table)
    return _unpack(changes.groupBy("deal_id").agg(F.max("s").alias("s")))


def run_latest_state(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the upserted latest-state table of ``source`` up to date and return it."""
    tag = lake.source_tag(source)
    table = f"deal_state_changes_{tag}"
    rows = snapshot_stream(spark, source, max_files_per_trigger).filter(
        F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, batch_id, LAYER, table)

    latest = _latest_per_deal(rows)
    stream_id = ensure_sink(spark, LAYER, table, latest.schema)
    query = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", stream_checkpoint(spark, "latest_deal_state", source, stream_id))
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return upserted_state(spark, table)


def latest_deal_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest weekly state per deal, upserted from the snapshot feed in ``data_dir``."""
    return run_latest_state(spark, snapshot_source(data_dir))


# SQL statement of the result (DuckDB dialect).


LATEST_DEAL_STATE_STREAM_SQL = with_ctes(MERGED) + """
SELECT deal_id, snapshot_date, stage, forecast_category, amount, close_date, owner_id, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY snapshot_date DESC) AS rn FROM merged)
WHERE rn = 1"""
