"""Silver-layer cleaning of the four exports.

None of these deduplicates, trims or changes case: they drop rows without a
key, rename, cast and add flags.  Flags are always true or false, never NULL,
and are written as ``x IS NOT NULL AND p`` so a filter on a flag still reaches
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import days_between
from quotaline.functions.numeric import money

QUARTER_PATTERN = r"^0*[1-9][0-9]* Q[1-4]$"


def clean_owners(raw: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """One row per owners row with an id: renamed columns, active flag and tenure in days."""
    start = F.col("role_start_date").cast("date")
    end = F.col("role_end_date").cast("date")
    return raw.filter(F.col("owner_id").isNotNull()).select(
        F.col("owner_id"),
        F.col("name").alias("owner_name"),
        F.col("email").alias("owner_email"),
        F.col("role").alias("owner_role"),
        F.col("manager").alias("manager_name"),
        F.col("segment").alias("sales_segment"),
        start.alias("role_start_date"),
        end.alias("role_end_date"),
        end.isNull().alias("is_active"),
        days_between(F.coalesce(end, F.lit(as_of)), start).alias("tenure_days"),
    )


def clean_deals(raw: DataFrame, period=config.PERIOD) -> DataFrame:
    """One row per deal export row with an id: filled account attributes, age and status flags."""
    stage = F.col("deal_stage")
    close = F.col("close_date").cast("date")
    created = F.col("created_date").cast("date")
    return raw.filter(F.col("deal_id").isNotNull()).select(
        "deal_id",
        "owner_id",
        "deal_stage",
        "forecast_category",
        "record_type",
        "deal_type",
        "deal_order_type",
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c)
          for c in ("account_industry", "account_region", "account_size", "deal_source")],
        money(F.col("deal_amount")).alias("deal_amount"),
        created.alias("created_date"),
        close.alias("close_date"),
        days_between(close, created).alias("deal_age_days"),
        st.is_won(stage).alias("is_won"),
        st.is_lost(stage).alias("is_lost"),
        st.is_open(stage).alias("is_open"),
        st.in_range(close, period).alias("is_in_period"),
    )


def clean_snapshots(
    raw: DataFrame,
    latest=config.LATEST,
    period=config.PERIOD,
    next_period=config.NEXT_PERIOD,
) -> DataFrame:
    """One row per snapshot row with a deal and a date: status, latest-week and period flags."""
    stage = F.col("stage")
    snap = F.col("snapshot_date").cast("date")
    return raw.filter(F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "deal_id",
        "owner_id",
        snap.alias("snapshot_date"),
        F.col("close_date").cast("date").alias("close_date"),
        "stage",
        "forecast_category",
        money(F.col("amount")).alias("amount"),
        st.is_won(stage).alias("is_won"),
        st.is_lost(stage).alias("is_lost"),
        st.is_open(stage).alias("is_open"),
        (snap.isNotNull() & (snap == F.lit(latest))).alias("is_latest_snapshot"),
        st.in_range(snap, period).alias("is_in_period"),
        st.in_range(snap, next_period).alias("is_in_next_period"),
    )


def parse_quarter(quarter):
    """(fiscal_year, fiscal_quarter) from a 'YYYY QN' label; NULLs for NULL; raises on any other form."""
    checked = (
        F.when(quarter.isNull(), F.lit(None).cast("string"))
        .when(quarter.rlike(QUARTER_PATTERN), quarter)
        .otherwise(F.raise_error(F.concat(F.lit("malformed quarter label: "), quarter)).cast("string"))
    )
    parts = F.split(checked, " ")
    year = parts.getItem(0).cast("long")
    qtr = F.replace(parts.getItem(1), F.lit("Q"), F.lit("")).cast("long")
    return year, qtr


def clean_targets(raw: DataFrame, max_target=config.MAX_TARGET) -> DataFrame:
    """One row per target row with an owner: fiscal year and quarter, and an unrealistic-amount flag."""
    amount = money(F.col("target_amount"))
    year, qtr = parse_quarter(F.col("quarter"))
    return raw.filter(F.col("owner_id").isNotNull()).select(
        "owner_id",
        F.col("quarter").alias("quarter_label"),
        "segment",
        year.alias("fiscal_year"),
        qtr.alias("fiscal_quarter"),
        amount.alias("target_amount"),
        (amount.isNotNull() & (amount > F.lit(max_target))).alias("is_unrealistic_target"),
    )
