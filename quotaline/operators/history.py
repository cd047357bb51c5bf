"""Per-deal history analytics over the weekly snapshots.

Sequence operators read the merged history (one row per deal and week, see
``operators.merge.merge_snapshots``) and use windows partitioned by deal: a
deal's rows are bounded by the number of weeks in the calendar, so no window
partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import whole_days_since_midnight
from quotaline.functions.numeric import rounded_ratio

def by_deal() -> Window:
    """Window over a deal's merged rows in snapshot order."""
    return Window.partitionBy("deal_id").orderBy("snapshot_date")


# ------------------------------------------------------------- cleaned snapshots


def stage_durations(snap: DataFrame) -> DataFrame:
    """Per deal, owner and stage as stored: rows, first and last snapshot date."""
    return snap.groupBy("deal_id", "owner_id", "stage").agg(
        F.count("*").alias("weeks_in_stage"),
        F.min("snapshot_date").alias("stage_entry_date"),
        F.max("snapshot_date").alias("stage_exit_date"),
    )


def stage_first_seen(snap: DataFrame) -> DataFrame:
    return snap.groupBy("deal_id", "stage").agg(F.min("snapshot_date").alias("first_seen_date"))


def deal_velocity(durations: DataFrame) -> DataFrame:
    """Per open stage (exact names): deals, mean/max/min/total weeks; longest mean first."""
    weeks = F.col("weeks_in_stage")
    return (
        durations.filter(F.col("stage").isNotNull() & ~F.col("stage").isin(st.WON, st.LOST))
        .groupBy("stage")
        .agg(
            F.countDistinct("deal_id").alias("total_deals"),
            rounded_ratio(F.sum(weeks), F.count(weeks), factor=1, digits=1).alias("avg_weeks_in_stage"),
            F.max(weeks).alias("max_weeks_stuck"),
            F.min(weeks).alias("min_weeks_in_stage"),
            F.sum(weeks).alias("total_weeks_spent"),
        )
        .orderBy(F.desc_nulls_last("avg_weeks_in_stage"), "stage")
    )


def funnel_conversion(first_seen: DataFrame, pairs=st.FUNNEL_PAIRS) -> DataFrame:
    """Deals ever seen per funnel stage and conversion between adjacent stages.

    Counts are independent per stage (not a cohort); a pair with a stage no
    deal entered is left out.
    """
    names = sorted({s for p in pairs for s in p})
    entered = (
        first_seen.filter(F.col("stage").isin(*names))
        .groupBy("stage")
        .agg(F.countDistinct("deal_id").alias("n"))
    )
    spark = first_seen.sparkSession
    pair_df = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)], "from_stage string, to_stage string, _o int")
    ins = entered.select(F.col("stage").alias("from_stage"), F.col("n").alias("deals_in"))
    outs = entered.select(F.col("stage").alias("to_stage"), F.col("n").alias("deals_out"))
    rate = rounded_ratio(F.col("deals_out"), F.col("deals_in"))
    return (
        pair_df.join(ins, "from_stage").join(outs, "to_stage")
        .orderBy("_o")
        .select(
            "from_stage", "to_stage", "deals_in", "deals_out",
            rate.alias("conversion_rate_pct"),
            (F.lit(100.0) - rate).alias("drop_off_rate_pct"),
        )
    )


# --------------------------------------------------------------- merged history


def stage_transitions(merged: DataFrame) -> DataFrame:
    rows = merged.filter(F.col("stage").isNotNull())
    prev = F.lag("stage").over(by_deal())
    pairs = rows.select("deal_id", prev.alias("from_stage"), F.col("stage").alias("to_stage"))
    return (
        pairs.filter(F.col("from_stage").isNotNull() & (F.col("from_stage") != F.col("to_stage")))
        .groupBy("from_stage", "to_stage")
        .agg(F.count("*").alias("transitions"), F.countDistinct("deal_id").alias("deals"))
    )


def stage_regressions(merged: DataFrame) -> DataFrame:
    order = st.stage_order(F.col("stage"), st.OPEN_STAGES)
    rows = merged.select("deal_id", "snapshot_date", order.alias("o")).filter(F.col("o").isNotNull())
    back = rows.withColumn("prev", F.lag("o").over(by_deal())).filter(F.col("o") < F.col("prev"))
    return back.groupBy("deal_id").agg(
        F.count("*").alias("regressions"), F.min("snapshot_date").alias("first_regression_date")
    )


def stage_runs(merged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows in one stage; gaps and owner changes do not split a run."""
    rows = merged.filter(F.col("stage").isNotNull()).select("deal_id", "snapshot_date", "stage")
    starts = F.coalesce(F.lag("stage").over(by_deal()) != F.col("stage"), F.lit(True)).cast("int")
    numbered = rows.withColumn("_new", starts).withColumn(
        "_run", F.sum("_new").over(by_deal().rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("deal_id", "_run").agg(
        F.first("stage").alias("stage"),
        F.min("snapshot_date").alias("run_start"),
        F.max("snapshot_date").alias("run_end"),
        F.count("*").alias("weeks"),
    ).select("deal_id", "stage", "run_start", "run_end", "weeks")


def stalled_deals(merged: DataFrame, latest=config.LATEST, min_weeks: int = 8) -> DataFrame:
    """Open deals of the latest week that have stayed ``min_weeks`` or more rows in their stage."""
    upto = merged.filter(F.col("snapshot_date") <= F.lit(latest))
    runs = stage_runs(upto)
    current_run = runs.filter(F.col("run_end") == F.lit(latest))
    book = upto.filter((F.col("snapshot_date") == F.lit(latest)) & st.is_open_canonical(F.col("stage")))
    return (
        book.select("deal_id", "owner_id", "amount", "stage")
        .join(current_run.select("deal_id", "run_start", F.col("weeks").alias("weeks_in_stage")), "deal_id")
        .filter(F.col("weeks_in_stage") >= min_weeks)
        .select("deal_id", "owner_id", "stage", "amount", "run_start", "weeks_in_stage")
    )


def deal_stage_paths(merged: DataFrame) -> DataFrame:
    """Distinct stage sequences (runs joined by ' > ') with deal and won counts."""
    runs = stage_runs(merged)
    per_deal = runs.groupBy("deal_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("run_start", "stage"))), lambda x: x["stage"]),
            " > ",
        ).alias("path")
    )
    return per_deal.groupBy("path").agg(
        F.count("*").alias("deals"),
        F.count_if(F.col("path").endswith(" > " + st.WON) | (F.col("path") == st.WON)).alias("won_deals"),
    )


TRACKED = ["stage", "forecast_category", "amount", "close_date", "owner_id"]


def deal_history_versions(merged: DataFrame) -> DataFrame:
    """Change-only history: one row per maximal run of equal tracked attributes.

    NULL equals NULL; a return to earlier values opens a new version and
    missing weeks do not split one.  ``valid_to`` is the next version's start.
    """
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_deal()))
        same = eq if same is None else same & eq
    first = F.row_number().over(by_deal()) == 1
    flagged = merged.select("deal_id", "snapshot_date", *TRACKED).withColumn(
        "_new", F.when(first, 1).when(same, 0).otherwise(1)
    )
    numbered = flagged.withColumn("_v", F.sum("_new").over(by_deal().rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.filter(F.col("_new") == 1).select(
        "deal_id", F.col("snapshot_date").alias("valid_from"), *TRACKED
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("deal_id").orderBy("valid_from"))
    return versions.select(
        "deal_id", "valid_from", nxt.alias("valid_to"), *TRACKED, nxt.isNull().alias("is_current")
    )


def close_date_slippage(merged: DataFrame) -> DataFrame:
    rows = merged.filter(st.is_open_canonical(F.col("stage")) & F.col("close_date").isNotNull())
    prev = F.lag("close_date").over(by_deal())
    step = rows.select("deal_id", "snapshot_date", "close_date", F.datediff("close_date", prev).alias("d"))
    out = step.groupBy("deal_id").agg(
        F.count_if(F.col("d") > 0).alias("pushes"),
        F.count_if(F.col("d") < 0).alias("pulls"),
        F.coalesce(F.sum(F.when(F.col("d") > 0, F.col("d"))), F.lit(0)).cast("long").alias("days_pushed"),
        F.min_by("close_date", "snapshot_date").alias("first_close_date"),
        F.max_by("close_date", "snapshot_date").alias("last_close_date"),
    )
    return out.filter(F.col("pushes") > 0)


def amount_change_history(merged: DataFrame) -> DataFrame:
    rows = merged.filter(F.col("amount").isNotNull())
    prev = F.lag("amount").over(by_deal())
    step = rows.select("deal_id", "snapshot_date", "amount", (F.col("amount") != prev).alias("chg"))
    return step.groupBy("deal_id").agg(
        F.min_by("amount", "snapshot_date").alias("first_amount"),
        F.max_by("amount", "snapshot_date").alias("last_amount"),
        F.count_if(F.col("chg")).alias("changes"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


def category_downgrades(merged: DataFrame) -> DataFrame:
    rank = st.category_rank(F.col("forecast_category"))
    rows = merged.select("deal_id", "snapshot_date", "forecast_category", "amount", rank.alias("r")).filter(
        F.col("r").isNotNull()
    )
    paired = rows.select(
        "*", F.lag("r").over(by_deal()).alias("pr"), F.lag("forecast_category").over(by_deal()).alias("from_category")
    )
    return paired.filter(F.col("r") < F.col("pr")).select(
        "deal_id", "snapshot_date", "from_category", F.col("forecast_category").alias("to_category"), "amount"
    )


def owner_reassignments(merged: DataFrame) -> DataFrame:
    rows = merged.filter(F.col("owner_id").isNotNull())
    pairs = rows.select("deal_id", F.lag("owner_id").over(by_deal()).alias("from_owner_id"), F.col("owner_id").alias("to_owner_id"))
    return (
        pairs.filter(F.col("from_owner_id").isNotNull() & (F.col("from_owner_id") != F.col("to_owner_id")))
        .groupBy("from_owner_id", "to_owner_id")
        .agg(F.count("*").alias("reassignments"), F.countDistinct("deal_id").alias("deals"))
    )


def as_of_deal_state(merged: DataFrame, as_of_date) -> DataFrame:
    """Each deal's last snapshot on or before ``as_of_date`` (the snapshot date decides)."""
    cols = ["stage", "forecast_category", "amount", "close_date", "owner_id"]
    return (
        merged.filter(F.col("snapshot_date") <= F.lit(as_of_date))
        .groupBy("deal_id")
        .agg(F.max(F.struct("snapshot_date", *cols)).alias("_s"))
        .select("deal_id", *[F.col(f"_s.{c}").alias(c) for c in ["snapshot_date", *cols]])
    )


def deal_outcomes(merged: DataFrame) -> DataFrame:
    """Canonical stage of each deal's latest merged row: 'won', 'lost' or 'open'."""
    last = merged.groupBy("deal_id").agg(F.max_by("stage", "snapshot_date").alias("last_stage"))
    return last.select(
        "deal_id",
        F.when(F.col("last_stage") == st.WON, "won").when(F.col("last_stage") == st.LOST, "lost").otherwise("open").alias("outcome"),
    )


def cohort_funnel(current: DataFrame, merged: DataFrame) -> DataFrame:
    """Per month of creation: deals, how many reached each later stage, won or lost."""
    order = st.stage_order(F.col("stage"))
    reach = merged.groupBy("deal_id").agg(
        F.max(order).alias("top"),
        F.max((F.col("stage") == st.WON).cast("int")).alias("won"),
        F.max((F.col("stage") == st.LOST).cast("int")).alias("lost"),
    )
    cohort = current.filter(F.col("created_date").isNotNull()).select(
        "deal_id", F.trunc("created_date", "month").alias("cohort_month")
    )
    top = F.col("top")
    return cohort.join(reach, "deal_id", "left").groupBy("cohort_month").agg(
        F.count("*").alias("deals"),
        F.count_if(top >= 2).alias("reached_qualification"),
        F.count_if(top >= 3).alias("reached_proposal"),
        F.count_if(top >= 4).alias("reached_negotiation"),
        F.count_if(F.col("won") == 1).alias("won"),
        F.count_if(F.col("lost") == 1).alias("lost"),
    )


def snapshot_weeks_late(snapshots: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per snapshot week: rows, rows loaded more than ``late_after_days`` days late, worst delay."""
    delay = whole_days_since_midnight(F.col("snapshot_date"), F.col("loaded_at"))
    return (
        snapshots.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(delay > late_after_days).alias("late_rows"),
            F.max(delay).alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("total_rows"))
    )


def approx_distinct_per_week(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog++ estimates of distinct deals and owners per snapshot week."""
    return (
        snapshots.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("deal_id", rsd).alias("approx_deals"),
            F.approx_count_distinct("owner_id", rsd).alias("approx_owners"),
        )
    )


def sales_cycle_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close per deal type and outcome."""
    age = F.datediff("close_date", "created_date")
    closed = current.filter(F.col("deal_stage").isin(st.WON, st.LOST) & (age > 0)).select(
        "deal_type",
        F.when(F.col("deal_stage") == st.WON, "won").otherwise("lost").alias("outcome"),
        age.cast("long").alias("age"),
    )
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return closed.groupBy("deal_type", "outcome").agg(F.count("*").alias("closed_deals"), q.alias("_q")).select(
        "deal_type", "outcome", "closed_deals",
        F.col("_q")[0].cast("long").alias("p50_days"), F.col("_q")[1].cast("long").alias("p90_days"),
    )


LATER_STAGES = st.STAGES[1:]


def stage_conversion_time(merged: DataFrame, current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Weeks from a deal's first Prospecting week to its first week in each later stage, per account size.

    Only deals seen in Prospecting count, and only stages first reached on or
    after that week.  Means, maxima and counts are exact; medians and 90th
    percentiles come from ``percentile_approx`` so no group's values are
    gathered in one place.
    """
    first = (
        merged.filter(F.col("stage").isin(*st.STAGES))
        .groupBy("deal_id", "stage")
        .agg(F.min("snapshot_date").alias("first_week"))
    )
    start = first.filter(F.col("stage") == st.STAGES[0]).select("deal_id", F.col("first_week").alias("start"))
    sizes = current.select("deal_id", F.coalesce("account_size", F.lit("Unknown")).alias("account_size"))
    days = F.datediff("first_week", "start")
    reached = (
        first.filter(F.col("stage").isin(*LATER_STAGES))
        .join(start, "deal_id")
        .filter(days >= 0)
        .join(sizes, "deal_id", "left")
        .select(F.coalesce("account_size", F.lit("Unknown")).alias("account_size"), "stage", days.alias("days"))
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return reached.groupBy("account_size", "stage").agg(
        F.count("*").alias("deals"),
        rounded_ratio(F.sum("days"), F.count("*") * 7, factor=1, digits=1).alias("avg_weeks"),
        (q[0] / 7.0).alias("p50_weeks"),
        (q[1] / 7.0).alias("p90_weeks"),
        (F.max("days") / 7.0).alias("max_weeks"),
    )
