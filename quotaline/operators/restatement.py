"""What changed after a figure was reported: restated weeks and missed forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import whole_days_since_midnight
from quotaline.operators.openbook import CENTS_SUM, open_rows_on


def _total(amount):
    return F.coalesce(F.sum(amount), F.lit(0)).cast(CENTS_SUM)


def restated_open_book(deals_snapshot: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Each week's open book as first reported and as it stands now, with the deals that make the difference.

    The reported version ignores rows loaded more than ``late_after_days``
    days after their week.  Both versions come out of one aggregate per deal
    and week, by the same newest-load rule as the merged snapshots.
    """
    load = F.struct("loaded_at", "amount", "stage")
    in_time = whole_days_since_midnight(F.col("snapshot_date"), F.col("loaded_at")) <= late_after_days
    versions = (
        deals_snapshot.filter(F.col("deal_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("deal_id", "snapshot_date")
        .agg(F.max(F.when(in_time, load)).alias("reported"), F.max(load).alias("current"))
    )

    def is_open(version):
        return st.is_open_canonical(st.canonical_stage(F.col(f"{version}.stage")))

    def amount(version):
        return F.when(F.col(f"in_{version}"), F.coalesce(F.col(f"{version}.amount"), F.lit(0)))

    books = versions.withColumns({"in_reported": is_open("reported"), "in_current": is_open("current")}).filter(
        "in_reported OR in_current"
    ).select("snapshot_date", amount("reported").alias("before"), amount("current").alias("now"))
    before, now = F.col("before"), F.col("now")
    return books.groupBy("snapshot_date").agg(
        _total(before).alias("reported_amount"),
        F.count_if(before.isNull()).alias("added_deals"),
        _total(F.when(before.isNull(), now)).alias("added_amount"),
        F.count_if(now.isNull()).alias("removed_deals"),
        _total(F.when(now.isNull(), before)).alias("removed_amount"),
        F.count_if(before != now).alias("corrected_deals"),
        _total(now - before).alias("corrected_amount"),
        _total(now).alias("current_amount"),
    )


def forecast_miss_bridge(
    merged: DataFrame, current: DataFrame, call_date=dt.date(2024, 12, 30), period=config.PERIOD
) -> DataFrame:
    """From the amount called at the start of ``period`` to the amount booked in it, per market and step.

    A deal is called when it is open on ``call_date`` as Commit or Best Case
    and due in the period.  The steps after ``called`` are ``repriced``,
    ``lost``, ``slipped``, ``not_called`` (open then, but not called) and
    ``new``; a market's steps add up to what it booked.
    """
    week = open_rows_on(merged, call_date).select(
        "deal_id",
        F.lit(True).alias("was_open"),
        (F.coalesce(F.col("forecast_category").isin("Commit", "Best Case"), F.lit(False))
         & st.in_range(F.col("close_date"), period)).alias("called"),
        F.coalesce("amount", F.lit(0)).alias("called_amount"),
    )
    deals = current.select(
        "deal_id", "account_industry", "account_region", "deal_stage",
        (st.is_won(F.col("deal_stage")) & st.in_range(F.col("close_date"), period)).alias("booked"),
        F.coalesce("deal_amount", F.lit(0)).alias("booked_amount"),
    )
    both = week.join(deals, "deal_id", "full").fillna(False, ["was_open", "called", "booked"])
    called, booked = F.col("called"), F.col("booked")
    was, got = F.col("called_amount"), F.col("booked_amount")

    def step(name, amount):
        return F.struct(name.alias("step"), amount.cast(CENTS_SUM).alias("amount"))

    missed = F.when(st.is_lost(F.col("deal_stage")), "lost").otherwise("slipped")
    unforeseen = F.when(F.col("was_open"), "not_called").otherwise("new")
    outcome = (
        F.when(called & booked & (was != got), step(F.lit("repriced"), got - was))
        .when(called & ~booked, step(missed, -was))
        .when(~called & booked, step(unforeseen, got))
    )
    steps = F.array_compact(F.array(F.when(called, step(F.lit("called"), was)), outcome))
    return (
        both.filter(called | booked)
        .select(
            F.coalesce("account_industry", F.lit("Unknown")).alias("account_industry"),
            F.coalesce("account_region", F.lit("Unknown")).alias("account_region"),
            F.inline(steps),
        )
        .groupBy("account_industry", "account_region", "step")
        .agg(F.count("*").alias("deals"), _total(F.col("amount")).alias("amount"))
    )
