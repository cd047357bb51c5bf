"""The stored change-only deal history and its incremental maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.operators import history
from quotaline.sources import lake

LAYER = "silver"
NAME = "deal_history"


def rebuild_history(merged: DataFrame, layer: str = LAYER, name: str = NAME) -> DataFrame:
    """Build the whole change-only history and replace the stored table."""
    return lake.replace_table(history.deal_history_versions(merged), layer, name)


def merge_new_weeks(new_rows: DataFrame, merged: DataFrame, layer: str = LAYER, name: str = NAME) -> DataFrame:
    """Fold newly loaded snapshot rows, late and corrected weeks included, into the stored history.

    ``merged`` is the merged snapshot history with the new rows in it.  Deals
    with new rows are recomputed from all their weeks, because a late week can
    split a version that is stored already; the versions of other deals are
    carried over unchanged.
    """
    spark = new_rows.sparkSession
    stored = lake.read_table(spark, layer, name)
    touched = new_rows.select("deal_id").distinct()
    keep = stored.join(touched, "deal_id", "left_anti")
    rebuilt = history.deal_history_versions(merged.join(touched, "deal_id", "left_semi"))
    lake.ensure_checkpoint_dir(spark)
    result = keep.unionByName(rebuilt).checkpoint(eager=True)
    return lake.replace_table(result, layer, name)


def refresh_history(merged: DataFrame, name: str, layer: str = LAYER) -> DataFrame:
    """Bring the stored history in line with ``merged``, recomputing only deals whose weeks have changed.

    A second table keeps the number of weeks and a hash sum of each deal.  It is
    written last, so a run that was stopped is simply repeated.
    """
    spark, contents = merged.sparkSession, f"{name}_contents"
    tracked = F.xxhash64("snapshot_date", *history.TRACKED).cast("decimal(20,0)")
    now = merged.groupBy("deal_id").agg(F.count("*").alias("weeks"), F.sum(tracked).cast("decimal(38,0)").alias("hashes"))
    if lake.table_exists(spark, layer, name) and lake.table_exists(spark, layer, contents):
        was = lake.read_table(spark, layer, contents).select("deal_id", F.struct("weeks", "hashes").alias("was"))
        changed = (
            now.select("deal_id", F.struct("weeks", "hashes").alias("now")).join(was, "deal_id", "full")
            .filter(~F.col("now").eqNullSafe(F.col("was"))).select("deal_id")
        )
        stored = merge_new_weeks(changed, merged, layer, name)
    else:
        stored = rebuild_history(merged, layer, name)
    lake.replace_table(now, layer, contents)
    return stored
