"""The range of amounts that the open book may bring in."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.operators.openbook import open_rows_on

# Deals of a region that are drawn one by one, the largest first; all smaller ones together are
# close to normal beside them.  Up to 1000, Spark drops other rows before it shuffles.
DRAWN_DEALS = 1000
# Simulated outcomes per region: quantiles are within about 0.01 of their probability.
OUTCOMES = 20_000
_BLOCK = 250

RANGE_SCHEMA = (
    "account_region string, open_deals bigint, expected_amount double, p10 double, p50 double, p90 double"
)


def _simulate(key: tuple, totals: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
    """Quantiles of one region's total, in whole cents; the same rows always give the same draws."""
    region = None if pd.isna(key[0]) else key[0]
    whole = totals.iloc[0]
    drawn = drawn.sort_values("place")
    cents, chance = drawn["cents"].to_numpy(float), drawn["chance"].to_numpy(float)
    rng = np.random.default_rng(zlib.crc32((region or "").encode()))
    outcomes = np.zeros(OUTCOMES)
    if whole["open_deals"] > len(drawn):
        mean = 100 * whole["expected_amount"] - cents @ chance
        variance = max(0.0, whole["variance"] - (cents**2) @ (chance * (1 - chance)))
        outcomes = np.rint(rng.normal(mean, np.sqrt(variance), OUTCOMES))
    for i in range(0, len(cents), _BLOCK):
        block = cents[i:i + _BLOCK]
        outcomes += (rng.random((OUTCOMES, len(block))) < chance[i:i + _BLOCK]) @ block
    low, middle, high = np.quantile(outcomes, [0.1, 0.5, 0.9], method="inverted_cdf") / 100
    return pd.DataFrame({
        "account_region": [region], "open_deals": [whole["open_deals"]],
        "expected_amount": [whole["expected_amount"]], "p10": [low], "p50": [middle], "p90": [high],
    })


def bookings_range(merged: DataFrame, current: DataFrame, latest=config.LATEST) -> DataFrame:
    """Low, middle and high total of the latest open book per region, and for the whole book (NULL region).

    Every deal is won by itself with its category's weight.  The largest deals
    of a region are drawn singly and the others enter by their mean and
    variance, so a task simulates a bounded number of deals however large the
    book is.  An empty book has no rows.
    """
    accounts = current.select("deal_id", "account_region")
    region = F.coalesce("account_region", F.lit("Unknown"))
    cents = F.round(F.col("amount").cast("double") * 100)
    chance = F.col("weight").cast("double")
    deals = (
        open_rows_on(merged, latest)
        .join(accounts, "deal_id", "left")
        .select(
            "deal_id",
            F.explode(F.array(region, F.lit(None))).alias("account_region"),
            F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
            st.category_weight(F.col("forecast_category")).alias("weight"),
        )
        .withColumns({"cents": cents, "chance": chance})
    )
    totals = deals.groupBy("account_region").agg(
        F.count("*").alias("open_deals"),
        F.sum(F.col("amount") * F.col("weight")).cast("double").alias("expected_amount"),
        F.sum(F.col("cents") ** 2 * F.col("chance") * (1 - F.col("chance"))).alias("variance"),
    )
    by_size = Window.partitionBy("account_region").orderBy(F.abs("amount").desc(), "deal_id")
    drawn = deals.withColumn("place", F.row_number().over(by_size)).filter(F.col("place") <= DRAWN_DEALS).select(
        F.col("account_region").alias("region"), "place", "cents", "chance"
    )
    return totals.groupBy("account_region").cogroup(drawn.groupBy("region")).applyInPandas(_simulate, RANGE_SCHEMA)
