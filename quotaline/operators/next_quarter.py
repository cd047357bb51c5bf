"""What each region will book next quarter, from open deals and from deals not yet created."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st


def quarter_start(day: dt.date, ahead: int = 0) -> dt.date:
    n = day.year * 4 + (day.month - 1) // 3 + ahead
    return dt.date(n // 4, n % 4 * 3 + 1, 1)


def _calls(merged: DataFrame, latest: dt.date) -> list[Row]:
    """The last week of each quarter, the week it learns from and the quarter it predicts: one row per quarter."""
    weeks = merged.filter(F.col("snapshot_date") <= F.lit(latest)).groupBy(F.trunc("snapshot_date", "quarter"))
    found = sorted((r.last, r.first) for r in weeks.agg(F.max("snapshot_date").alias("last"), F.min("snapshot_date").alias("first")).collect())
    rows = []
    for n, (day, first) in enumerate(found):
        this, next_, after = (quarter_start(day, k) for k in (0, 1, 2))
        # The quarter is not over yet on the call date: its wins so far stand for those of a whole one.
        scale = (next_ - this).days / ((day - this).days + 1)
        name = f"{next_.year} Q{(next_.month + 2) // 3}"
        rows.append(Row(
            call_date=day, learn_from=found[n - 1][0] if n else first, this_quarter=this, next_quarter=next_,
            next_end=after - dt.timedelta(days=1), quarter=name, scale=scale,
        ))
    return rows


def next_quarter_bookings(merged: DataFrame, current: DataFrame, latest: dt.date = config.LATEST) -> DataFrame:
    """Per region and quarter-end, the predicted and the booked amount of the following quarter.

    A call looks back one quarter: which share of the deals then open, by stage,
    has been won since, and how many more wins came from deals that were not.  The
    shares are applied to the region's open deals of the call date; wins of new
    deals are taken to grow with the number of open ones.  Only a deal's region
    may come from later than the call date.
    """
    quarters = _calls(merged, latest)
    calls = F.broadcast(merged.sparkSession.createDataFrame(quarters))
    region = F.coalesce("account_region", F.lit("Unknown")).alias("account_region")
    book = merged.filter(st.is_open_canonical(F.col("stage"))).select(
        F.col("snapshot_date").alias("week"), "deal_id", "stage", F.coalesce("amount", F.lit(0)).cast("double").alias("amount")
    )
    won = merged.filter(F.col("stage") == st.WON).groupBy("deal_id").agg(
        F.min(F.struct("snapshot_date", "close_date", "amount")).alias("w")
    ).select("deal_id", F.col("w.snapshot_date").alias("won_week"), F.col("w.close_date").alias("won_on"), F.col("w.amount").alias("won_amount"))
    wins = won.join(calls, F.trunc("won_on", "quarter") == F.col("this_quarter")).filter(F.col("won_week") <= F.col("call_date"))
    wins = wins.select("call_date", "deal_id", F.coalesce("won_amount", F.lit(0)).cast("double").alias("won_amount"))

    learned = (
        book.join(calls.select("call_date", "learn_from", "scale"), F.col("week") == F.col("learn_from"))
        .join(wins, ["call_date", "deal_id"], "left")
        .groupBy("call_date", "stage", "scale")
        .agg(F.count("*").alias("open"), F.count("won_amount").alias("won"))
    )
    share = learned.select("call_date", "stage", (F.col("won") * F.col("scale") / F.col("open")).alias("share"))
    all_wins = wins.groupBy("call_date").agg(F.count("*").alias("wins"), F.avg("won_amount").alias("mean_amount"))
    new_per_open = (
        learned.groupBy("call_date", "scale").agg(F.sum("open").alias("open"), F.sum("won").alias("won")).join(all_wins, "call_date")
        .select("call_date", ((F.col("wins") - F.col("won")) * F.col("scale") / F.col("open") * F.col("mean_amount")).alias("new_per_open"))
    )
    predicted = (
        book.join(calls.select("call_date"), F.col("week") == F.col("call_date"))
        .join(current.select("deal_id", region), "deal_id", "left").fillna("Unknown", ["account_region"])
        .groupBy("call_date", "account_region", "stage").agg(F.sum("amount").alias("amount"), F.count("*").alias("deals"))
        .join(share, ["call_date", "stage"], "left").join(new_per_open, "call_date", "left")
        .groupBy("call_date", "account_region")
        .agg(
            F.sum(F.col("amount") * F.coalesce("share", F.lit(0.0))).alias("old"),
            F.sum(F.col("deals") * F.coalesce("new_per_open", F.lit(0.0))).alias("new"),
        )
    )
    # Deals are summed per day first; the calendar bounds what meets the calls.
    days = current.filter(F.col("deal_stage") == st.WON).groupBy(region, "close_date").agg(F.sum("deal_amount").alias("amount"))
    booked = days.join(calls, F.trunc("close_date", "quarter") == F.col("next_quarter")).groupBy("call_date", "account_region").agg(
        F.sum("amount").alias("booked")
    )
    each_call = F.array(*[F.struct(F.lit(r.call_date).alias("call_date"), F.lit(r.quarter).alias("quarter"), F.lit(r.next_end).alias("next_end")) for r in quarters])
    every = current.select(region).distinct().select("account_region", F.inline(each_call))
    none, keys = F.lit(0.0), ["call_date", "account_region"]
    old, new = (F.greatest(F.coalesce(c, none), none) for c in ("old", "new"))
    return (
        every.join(predicted, keys, "left").join(booked, keys, "left")
        .select(
            *keys, "quarter", old.alias("from_open_deals"), new.alias("from_new_deals"), (old + new).alias("predicted_amount"),
            F.when(F.col("next_end") <= F.lit(latest), F.coalesce("booked", F.lit(0))).cast("decimal(38,2)").alias("booked_amount"),
        )
    )
