"""How long deals stay in a stage: survival curves and what goes with long stays.

A stay is one run of a deal's weekly rows in an open stage.  It has ended when
the deal has a later run; otherwise it is unfinished and only tells how long it
lasted at least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.operators.history import stage_runs


def open_stage_stays(merged: DataFrame) -> DataFrame:
    """Runs in the four open stages: ``deal_id``, ``stage``, ``weeks`` and whether the deal has moved on."""
    later = F.lead("run_start").over(Window.partitionBy("deal_id").orderBy("run_start"))
    runs = stage_runs(merged).withColumn("has_ended", later.isNotNull())
    return runs.filter(st.is_open_canonical(F.col("stage"))).select("deal_id", "stage", "weeks", "has_ended")


def stage_survival(merged: DataFrame) -> DataFrame:
    """Per open stage and length, the estimated share of stays that last longer (Kaplan-Meier).

    Stays are counted per stage and length first, so the windows see at most
    one row per week of the calendar.
    """
    lengths = open_stage_stays(merged).groupBy("stage", "weeks").agg(
        F.count("*").alias("stays"), F.count_if("has_ended").alias("ended")
    )
    by_length = Window.partitionBy("stage").orderBy("weeks")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = lengths.select("stage", "weeks", F.sum("stays").over(at_least).alias("at_risk"), "ended")
    up_to = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.withColumn("share_remaining", F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to))


ACCOUNT_ATTRIBUTES = ["account_industry", "account_region", "account_size", "deal_source", "deal_type"]


def stall_drivers(merged: DataFrame, current: DataFrame, owners_now: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Per stage and attribute value, how often stays reach ``min_weeks`` against the stage's average.

    An unfinished stay shorter than that is left out: it may still stall.
    Stays are counted per owner and attribute combination before reps are
    joined, so an owner of very many deals sends few rows.
    """
    stalled = F.col("weeks") >= min_weeks
    per_owner = (
        open_stage_stays(merged)
        .filter(stalled | F.col("has_ended"))
        .join(current.select("deal_id", "owner_id", *ACCOUNT_ATTRIBUTES), "deal_id")
        .groupBy("stage", "owner_id", *ACCOUNT_ATTRIBUTES)
        .agg(F.count("*").alias("stays"), F.count_if(stalled).alias("stalled"))
    )
    reps = owners_now.select("owner_id", F.col("is_active").cast("string").alias("rep_is_active"))
    attributes = [*ACCOUNT_ATTRIBUTES, "rep_is_active"]
    combinations = (
        per_owner.join(reps, "owner_id", "left")
        .groupBy("stage", *attributes)
        .agg(F.sum("stays").alias("stays"), F.sum("stalled").alias("stalled"))
    )
    values = (
        combinations.unpivot(["stage", "stays", "stalled"], attributes, "attribute", "value")
        .groupBy("stage", "attribute", F.coalesce("value", F.lit("Unknown")).alias("value"))
        .agg(F.sum("stays").alias("stays"), F.sum("stalled").alias("stalled"))
    )
    whole_stage = Window.partitionBy("stage", "attribute")
    p = F.col("p")
    share = F.col("stalled") / F.col("stays")
    z = (share - p) / F.sqrt(p * (1 - p) / F.col("stays"))
    return values.withColumn("p", F.sum("stalled").over(whole_stage) / F.sum("stays").over(whole_stage)).select(
        "stage", "attribute", "value", "stays", "stalled",
        share.alias("stalled_share"),
        F.when(p > 0, share / F.nullif(p, F.lit(0.0))).alias("lift"),
        F.when((p > 0) & (p < 1), F.round(z, 2)).alias("z_score"),
    )
