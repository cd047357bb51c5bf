"""When open deals will really close, judged by how past deals kept to their recorded dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.operators.history import by_deal

# Days ahead of the recorded close date at which deals begin to behave differently.
AHEAD = (7, 14, 28, 56, 91)
# Days ahead assumed without a recorded date, and the least that is taken.
UNKNOWN_AHEAD, LEAST_AHEAD = 60, 7
# Steps per unit of the time a deal takes relative to its days ahead, and the longest told apart.
STEPS, LONGEST = 50, 20


def open_weeks_with_close(merged: DataFrame) -> DataFrame:
    """Open rows with the next closed row of the deal: its week and its close date."""
    closed = F.when(F.col("stage").isin(st.WON, st.LOST), F.struct("snapshot_date", "close_date"))
    later = F.min(closed).over(by_deal().rowsBetween(1, Window.unboundedFollowing))
    return merged.select("deal_id", "snapshot_date", "stage", "close_date", later.alias("next")).filter(
        st.is_open_canonical(F.col("stage"))
    ).select(
        "deal_id", "snapshot_date", "stage", F.col("close_date").alias("recorded_date"),
        F.col("next.snapshot_date").alias("closed_week"), F.col("next.close_date").alias("closed_on"),
    )


def _ahead() -> Column:
    days = F.datediff("recorded_date", "snapshot_date")
    return F.greatest(F.coalesce(days, F.lit(UNKNOWN_AHEAD)), F.lit(LEAST_AHEAD))


def _band() -> Column:
    days = F.datediff("recorded_date", "snapshot_date")
    band = F.when(days.isNull(), -1)
    for n, most in enumerate(AHEAD):
        band = band.when(days < most, n)
    return band.otherwise(len(AHEAD))


def median_share(times: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``, the step by which half of the cases have ended (Kaplan-Meier); no row if that is never reached.

    ``times`` has columns ``step``, ``n`` cases that last so long and ``ended``, how many of them end there.
    """
    by_step = Window.partitionBy(*group).orderBy("step")
    steps = times.groupBy(*group, "step").agg(F.sum("n").alias("n"), F.sum("ended").alias("ended"))
    at_risk = F.sum("n").over(by_step.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_step.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        steps.withColumn("at_risk", at_risk).withColumn("left", left)
        .filter(F.col("left") <= 0.5).groupBy(*group).agg(F.min("step").alias("step"))
    )


def predicted_close_dates(merged: DataFrame, latest=config.LATEST) -> DataFrame:
    """Per deal open in the last week of each quarter, the day on which half of such deals have closed.

    Deals are compared by stage and by how far ahead their recorded date lies.
    The time a deal takes is measured against those days, so one that is due in a
    month and one that is due in a quarter learn from each other.  For each call
    date only weeks up to it count; a deal still open then counts as lasting at
    least so long.  Weeks are counted by dates before call dates are attached, so
    more quarters of history do not multiply the deals.
    """
    rows = open_weeks_with_close(merged)
    # One row per calendar quarter.
    weeks = merged.filter(F.col("snapshot_date") <= F.lit(latest)).groupBy(F.trunc("snapshot_date", "quarter"))
    calls = sorted(r.day for r in weeks.agg(F.max("snapshot_date").alias("day")).collect())
    call_dates = F.array(*[F.lit(d) for d in calls]).cast("array<date>")
    days_open = F.greatest(F.datediff(F.coalesce("closed_on", "closed_week"), "snapshot_date"), F.lit(1))
    counted = rows.groupBy(
        "snapshot_date", "stage", _band().alias("band"), _ahead().alias("ahead"), "closed_week", days_open.alias("days_open")
    ).agg(F.count("*").alias("n"))
    known = F.coalesce(F.col("closed_week") <= F.col("call_date"), F.lit(False))
    days = F.when(known, F.col("days_open")).otherwise(F.datediff("call_date", "snapshot_date"))
    times = (
        counted.withColumn("call_date", F.explode(F.filter(call_dates, lambda d: d >= F.col("snapshot_date"))))
        .select(
            "call_date", "stage", "band", "n", F.when(known, F.col("n")).otherwise(0).alias("ended"),
            F.least(F.floor(days * STEPS / F.col("ahead")), F.lit(LONGEST * STEPS)).alias("step"),
        )
    )
    alike = median_share(times, ["call_date", "stage", "band"])
    any_deal = median_share(times, ["call_date"]).withColumnRenamed("step", "any_step")
    share = (F.coalesce("step", "any_step", F.lit(STEPS)) + 0.5) / STEPS
    return (
        rows.filter(F.col("snapshot_date").isin(calls)).withColumn("band", _band()).withColumn("ahead", _ahead())
        .withColumnRenamed("snapshot_date", "call_date")
        .join(alike, ["call_date", "stage", "band"], "left").join(any_deal, "call_date", "left")
        .select(
            "call_date", "deal_id", "recorded_date",
            F.date_add("call_date", F.round(F.col("ahead") * share).cast("int")).alias("predicted_date"), "closed_on",
        )
    )
