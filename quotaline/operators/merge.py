"""Current-state builders: one row per key from repeated exports and loads.

Each picks a winning row per key with ``max(struct(...))``: the struct's
fields are the tie-break order (NULL lowest) followed by the remaining
columns, so the winner is deterministic and exact repeats collapse.  Being an
ordinary aggregate it combines map-side before the shuffle, which keeps a key
that holds a large share of the rows from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions import stages as st

DEAL_COLUMNS = [
    "deal_id", "owner_id", "created_date", "close_date", "deal_stage", "forecast_category",
    "deal_amount", "account_industry", "account_region", "account_size", "deal_source",
    "record_type", "deal_type", "deal_order_type", "exported_at",
]
SNAPSHOT_COLUMNS = [
    "deal_id", "snapshot_date", "stage", "forecast_category", "amount", "close_date", "owner_id",
    "loaded_at",
]
OWNER_COLUMNS = [
    "owner_id", "name", "email", "role", "manager", "segment", "role_start_date", "role_end_date",
]


def _pick_latest(df: DataFrame, keys: list[str], order: list[str], rest: list[str]) -> DataFrame:
    """Per key, the row that is largest by ``order`` (then by ``rest``), NULL lowest; columns ``rest``."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def current_deals(deals_meta: DataFrame, through: str = DEAL_COLUMNS[-1]) -> DataFrame:
    """One row per deal id: the newest export, ties by larger amount then later close date.

    Stage and category are trimmed and take canonical spelling when they match
    a known name ignoring case.  Loading exports in any order, or one twice,
    gives the same result.

    ``through`` leaves out the columns that follow it in ``DEAL_COLUMNS``, so
    they are neither read nor shuffled.  They are the last to decide between
    exports, so the columns that stay hold the same values either way.
    """
    columns = DEAL_COLUMNS[: DEAL_COLUMNS.index(through) + 1]
    rest = [c for c in columns if c != "deal_id"]
    picked = _pick_latest(
        deals_meta.filter(F.col("deal_id").isNotNull()),
        ["deal_id"],
        ["exported_at", "deal_amount", "close_date"],
        rest,
    )
    return picked.select(
        *[
            st.canonical_stage(F.col(c)).alias(c) if c == "deal_stage"
            else st.canonical_category(F.col(c)).alias(c) if c == "forecast_category"
            else F.col(c)
            for c in columns
        ]
    )


def merge_snapshots(deals_snapshot: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """One row per (deal_id, snapshot_date): the latest load wins, ties by larger amount.

    Rows that differ in the further columns ``apart`` are merged apart from each other.

    Rows with a NULL key are left out (see ``snapshot_quarantine``); late rows
    and weeks after the last complete week are kept.
    """
    keys = ["deal_id", "snapshot_date"]
    rest = [c for c in SNAPSHOT_COLUMNS if c not in keys]
    picked = _pick_latest(
        deals_snapshot.filter(F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull()),
        [*keys, *apart],
        ["loaded_at", "amount"],
        rest,
    )
    return picked.select(
        *[
            st.canonical_stage(F.col(c)).alias(c) if c == "stage"
            else st.canonical_category(F.col(c)).alias(c) if c == "forecast_category"
            else F.col(c)
            for c in [*SNAPSHOT_COLUMNS, *apart]
        ]
    )


def snapshot_quarantine(deals_snapshot: DataFrame) -> DataFrame:
    """Snapshot rows that cannot be merged because a key is NULL, with the reason."""
    reason = (
        F.when(F.col("deal_id").isNull(), F.lit("null_deal_id"))
        .otherwise(F.lit("null_snapshot_date"))
    )
    return deals_snapshot.filter(F.col("deal_id").isNull() | F.col("snapshot_date").isNull()).withColumn(
        "reason", reason
    )


def current_owners(owners: DataFrame) -> DataFrame:
    """One row per owner id: the latest role; ties prefer an open role, then the later end."""
    rest = [c for c in OWNER_COLUMNS if c != "owner_id"]
    picked = _pick_latest(
        owners.filter(F.col("owner_id").isNotNull()).withColumn("_open_role", F.col("role_end_date").isNull()),
        ["owner_id"],
        ["role_start_date", "_open_role", "role_end_date"],
        rest,
    )
    return picked.select(*OWNER_COLUMNS, F.col("role_end_date").isNull().alias("is_active"))
