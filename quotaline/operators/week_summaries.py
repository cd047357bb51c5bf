"""Small summaries of each week's open book that answer questions about any range of weeks.

A week's summary holds a sketch of its deals, which counts deals over several
weeks once, and a sketch of its amounts, which gives quantiles.  Both merge and
keep their size however many deals they have seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions import stages as st

# Base-2 logarithm of the places of a deal sketch (standard error 0.8%), and the size of an amount sketch (rank error 0.4%).
DEAL_PLACES, AMOUNT_SIZE = 14, 800


def open_rows(merged: DataFrame) -> DataFrame:
    return merged.filter(st.is_open_canonical(F.col("stage"))).select("snapshot_date", "deal_id", "amount")


def week_contents(rows: DataFrame) -> DataFrame:
    """Per week the number of rows and two sums of their hashes, to tell which weeks have changed."""
    sums = [F.sum(F.xxhash64(*c).cast("decimal(20,0)")).cast("decimal(38,0)").cast("string") for c in (("deal_id", "amount"), ("amount", "deal_id"))]
    return rows.groupBy("snapshot_date").agg(F.concat_ws(" ", F.count("*"), *sums).alias("content"))


def week_summaries(rows: DataFrame) -> DataFrame:
    """One row per week: sketches of its deals and of its amounts in cents."""
    return rows.groupBy("snapshot_date").agg(
        F.hll_sketch_agg("deal_id", DEAL_PLACES).alias("deals"),
        F.count("amount").alias("amounts"),
        F.kll_sketch_agg_bigint((F.col("amount") * 100).cast("bigint"), AMOUNT_SIZE).alias("cents"),
    )


def quarter_ranges(weeks: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """From the first day of each quarter that has one of ``weeks`` to the last day of the same and of each later one."""
    starts = sorted({dt.date(w.year, (w.month - 1) // 3 * 3 + 1, 1) for w in weeks})
    ends = [(s + dt.timedelta(days=95)).replace(day=1) - dt.timedelta(days=1) for s in starts]
    return [(s, e) for n, s in enumerate(starts) for e in ends[n:]]


def summarise_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Weeks, different deals and amount quantiles of each range, both ends included, from weekly summaries only."""
    days = (
        summaries.sparkSession.createDataFrame(ranges, "range_start date, range_end date").distinct()
        .withColumn("snapshot_date", F.explode(F.sequence("range_start", "range_end")))
    )

    def quantile(q: float):
        cents = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("cents", F.lit(q)))
        return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return (
        days.join(summaries, "snapshot_date").groupBy("range_start", "range_end")
        .agg(
            F.count("*").alias("weeks"), F.hll_sketch_estimate(F.hll_union_agg("deals")).alias("deals"),
            F.sum("amounts").alias("n"), F.kll_merge_agg_bigint("cents").alias("cents"),
        )
        .select("range_start", "range_end", "weeks", "deals", quantile(0.5).alias("p50_amount"), quantile(0.9).alias("p90_amount"))
    )
