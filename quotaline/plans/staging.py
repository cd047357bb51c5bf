"""Silver builds: cleaned tables, the current-deal table and the merged snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import cleaning, merge
from quotaline.plans import inputs
from quotaline.sources import lake
from quotaline.plans.sql_common import CURRENT, MERGED, OWNERS_CURRENT, STG_DEALS, STG_OWNERS, STG_SNAPSHOT, with_ctes

SILVER = "silver"


def stg_owners(spark: SparkSession, data_dir: str, as_of=config.AS_OF) -> DataFrame:
    """Cleaned reps with an active flag and tenure; replaces silver.stg_owners."""
    df = cleaning.clean_owners(inputs.raw(spark, data_dir).owners, as_of)
    return lake.replace_table(df, SILVER, "stg_owners")


def stg_deals_meta(spark: SparkSession, data_dir: str, period=config.PERIOD,
                   deal_buckets: int | None = config.DEAL_BUCKETS) -> DataFrame:
    """Cleaned deals with filled account attributes, age and status flags; replaces silver.stg_deals_meta.

    Stored bucketed on deal_id, ready for joins with the snapshots.
    """
    df = cleaning.clean_deals(inputs.raw(spark, data_dir).deals_meta, period)
    return lake.replace_table(df, SILVER, "stg_deals_meta", bucket_by=("deal_id", deal_buckets))


def stg_deals_snapshot(spark: SparkSession, data_dir: str, latest=config.LATEST, period=config.PERIOD,
                       next_period=config.NEXT_PERIOD) -> DataFrame:
    """Cleaned weekly snapshots with status and period flags; stored partitioned by snapshot_date."""
    df = cleaning.clean_snapshots(inputs.raw(spark, data_dir).deals_snapshot, latest, period, next_period)
    return lake.replace_table(df, SILVER, "stg_deals_snapshot", partition_by=["snapshot_date"])


def stg_targets(spark: SparkSession, data_dir: str, max_target=config.MAX_TARGET) -> DataFrame:
    """Cleaned quotas with fiscal year and quarter; a malformed quarter label fails the job."""
    df = cleaning.clean_targets(inputs.raw(spark, data_dir).targets, max_target)
    return lake.replace_table(df, SILVER, "stg_targets")


def upsert_current_deals(exports: DataFrame, layer: str = SILVER, name: str = "deals_current") -> DataFrame:
    """Merge deal exports into the stored current-deal table by deal_id.

    The stored rows and the new exports are reduced together with the same
    newest-export-wins rule, so an older export never overwrites a newer one
    and re-running an export changes nothing.  The merged result is
    checkpointed before it replaces the table it was read from.
    """
    spark = exports.sparkSession
    incoming = exports.select(*merge.DEAL_COLUMNS)
    if lake.table_exists(spark, layer, name):
        incoming = lake.read_table(spark, layer, name).select(*merge.DEAL_COLUMNS).unionByName(incoming)
    merged = merge.current_deals(incoming)
    lake.ensure_checkpoint_dir(spark)
    return lake.replace_table(merged.checkpoint(eager=True), layer, name)


def deals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per deal from repeated exports, merged into the feed's current-deal table.

    The table is ``silver.deals_current_<tag>``, tagged by the source folder.
    """
    return upsert_current_deals(
        inputs.raw(spark, data_dir).deals_meta, name=f"deals_current_{lake.source_tag(data_dir)}"
    )


def snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal and week, later loads winning; NULL-key rows go to a quarantine table."""
    snaps = inputs.raw(spark, data_dir).deals_snapshot
    lake.replace_table(merge.snapshot_quarantine(snaps), SILVER, "deals_snapshot_quarantine")
    return lake.replace_table(
        merge.merge_snapshots(snaps), SILVER, "deals_snapshot_merged", partition_by=["snapshot_date"]
    )


def owners_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per rep, the latest role winning."""
    return inputs.current_owners(spark, data_dir)


# ------------------------------------------------------------------------
# SQL statements of the results with default parameters (DuckDB dialect).


STG_OWNERS_SQL = with_ctes(STG_OWNERS) + "SELECT * FROM stg_owners"

STG_DEALS_META_SQL = with_ctes(STG_DEALS) + "SELECT * FROM stg_deals_meta"

STG_DEALS_SNAPSHOT_SQL = with_ctes(STG_SNAPSHOT) + "SELECT * FROM stg_deals_snapshot"

STG_TARGETS_SQL = """
SELECT owner_id, quarter AS quarter_label, segment, CAST(split_part(quarter, ' ', 1) AS BIGINT) AS fiscal_year,
  CAST(replace(split_part(quarter, ' ', 2), 'Q', '') AS BIGINT) AS fiscal_quarter,
  CAST(target_amount AS DECIMAL(28,9)) AS target_amount, coalesce(target_amount > 1000000, false) AS is_unrealistic_target
FROM targets WHERE owner_id IS NOT NULL"""

DEALS_UPSERT_SQL = with_ctes(CURRENT) + "SELECT * FROM cur"

SNAPSHOT_MERGE_SQL = with_ctes(MERGED) + "SELECT * FROM merged"

OWNERS_CURRENT_SQL = with_ctes(OWNERS_CURRENT) + "SELECT * FROM oc"
