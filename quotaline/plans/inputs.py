"""Lazily built inputs shared by the query functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import cleaning, merge
from quotaline.sources.exports import Exports, load_exports


@dataclass(frozen=True)
class Silver:
    owners: DataFrame
    deals: DataFrame
    snap: DataFrame
    targets: DataFrame


def raw(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Exports:
    return load_exports(spark, data_dir, fmt)


def silver_from(exports: Exports, as_of=config.AS_OF, period=config.PERIOD,
                next_period=config.NEXT_PERIOD, latest=config.LATEST,
                max_target=config.MAX_TARGET) -> Silver:
    return Silver(
        owners=cleaning.clean_owners(exports.owners, as_of),
        deals=cleaning.clean_deals(exports.deals_meta, period),
        snap=cleaning.clean_snapshots(exports.deals_snapshot, latest, period, next_period),
        targets=cleaning.clean_targets(exports.targets, max_target),
    )


def silver(spark: SparkSession, data_dir: str, **params) -> Silver:
    return silver_from(raw(spark, data_dir), **params)


def current_deals(spark: SparkSession, data_dir: str, through: str = "deal_source") -> DataFrame:
    """One row per deal with the columns up to ``through``; record types can be long notes that no report reads."""
    return merge.current_deals(raw(spark, data_dir).deals_meta, through)


def merged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deal and week, with all weeks of a deal in one partition.

    Rows are dealt out by deal once; merging the loads of a week and the
    per-deal windows that follow then need no further shuffle.
    """
    return merge.merge_snapshots(raw(spark, data_dir).deals_snapshot.repartition("deal_id"))


def current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.current_owners(raw(spark, data_dir).owners)
