"""Rep- and team-level reports that combine bookings, the open book and quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import days_between
from quotaline.functions.numeric import rounded_ratio
from quotaline.operators.bookings import rep_quarter_targets
from quotaline.operators.openbook import open_rows_on, weighted

CENTS_SUM = "decimal(38,2)"


def _zero(col):
    return F.coalesce(col, F.lit(0))


def deal_measures_by_owner(current: DataFrame, period=config.PERIOD) -> DataFrame:
    """Per owner: period wins and revenue, all-time won and lost counts, mean positive age."""
    stage = F.col("deal_stage")
    won = stage == F.lit(st.WON)
    lost = stage == F.lit(st.LOST)
    in_period = won & st.in_range(F.col("close_date"), period)
    age = F.datediff("close_date", "created_date")
    return current.filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count_if(in_period).alias("deals_won_period"),
        F.sum(F.when(in_period, F.col("deal_amount"))).alias("won_revenue_period"),
        F.count_if(won).alias("_won"),
        F.count_if(lost).alias("_lost"),
        F.avg(F.when((won | lost) & (age > 0), age)).alias("_age"),
    )


def open_book_by_owner(merged: DataFrame, latest=config.LATEST) -> DataFrame:
    return open_rows_on(merged, latest).filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count("*").alias("open_deals"), F.sum("amount").alias("open_amount")
    )


def rep_scorecard(owners_now: DataFrame, current: DataFrame, merged: DataFrame,
                  period=config.PERIOD, latest=config.LATEST, as_of=config.AS_OF) -> DataFrame:
    reps = owners_now.select("owner_id", "name", "segment", "is_active", "role_start_date", "role_end_date")
    j = reps.join(deal_measures_by_owner(current, period), "owner_id", "left").join(
        open_book_by_owner(merged, latest), "owner_id", "left"
    )
    return j.select(
        "owner_id", "name", "segment", "is_active",
        _zero(F.col("deals_won_period")).cast("long").alias("deals_won_period"),
        _zero(F.col("won_revenue_period")).cast(CENTS_SUM).alias("won_revenue_period"),
        rounded_ratio(F.col("_won"), F.col("_won") + F.col("_lost")).alias("win_rate_pct"),
        F.round(F.col("_age"), 0).alias("avg_days_to_close"),
        _zero(F.col("open_deals")).cast("long").alias("open_deals"),
        _zero(F.col("open_amount")).cast(CENTS_SUM).alias("open_amount"),
        days_between(F.coalesce("role_end_date", F.lit(as_of)), F.col("role_start_date")).alias("tenure_days"),
    )


def manager_rollup(owners_now: DataFrame, current: DataFrame, merged: DataFrame,
                   period=config.PERIOD, latest=config.LATEST) -> DataFrame:
    """Reps rolled up to their manager (as stored; NULL is a team of its own)."""
    won = (
        current.filter((F.col("deal_stage") == st.WON) & st.in_range(F.col("close_date"), period))
        .groupBy("owner_id").agg(F.sum("deal_amount").alias("won_rev"))
    )
    j = owners_now.select("owner_id", "manager", "is_active").join(open_book_by_owner(merged, latest), "owner_id", "left").join(
        won, "owner_id", "left"
    )
    return j.groupBy("manager").agg(
        F.count("*").alias("reps"),
        F.count_if("is_active").alias("active_reps"),
        _zero(F.sum("open_deals")).cast("long").alias("open_deals"),
        _zero(F.sum("open_amount")).cast(CENTS_SUM).alias("open_amount"),
        _zero(F.sum("won_rev")).cast(CENTS_SUM).alias("won_revenue_period"),
    )


def quota_coverage_by_rep(merged: DataFrame, current: DataFrame, targets: DataFrame,
                          year: int, quarter: int, bounds, latest=config.LATEST) -> DataFrame:
    """Open amount closing in a quarter plus amount already won, against that quarter's quota."""
    tgt = rep_quarter_targets(targets).filter(
        (F.col("fiscal_year") == year) & (F.col("fiscal_quarter") == quarter)
    ).select("owner_id", "target_amount")
    in_q = st.in_range(F.col("close_date"), bounds)
    open_amt = open_rows_on(merged, latest).filter(in_q).groupBy("owner_id").agg(F.sum("amount").alias("_open"))
    won_amt = current.filter((F.col("deal_stage") == st.WON) & in_q).groupBy("owner_id").agg(
        F.sum("deal_amount").alias("_won")
    )
    j = tgt.join(open_amt, "owner_id", "left").join(won_amt, "owner_id", "left")
    o, w = _zero(F.col("_open")), _zero(F.col("_won"))
    return j.select(
        "owner_id",
        F.col("target_amount").cast("decimal(18,2)").alias("target_amount"),
        o.cast(CENTS_SUM).alias("open_amount"),
        w.cast(CENTS_SUM).alias("won_amount"),
        rounded_ratio(o + w, F.col("target_amount"), factor=1, digits=2).alias("coverage_ratio"),
    )


def forecast_accuracy(merged: DataFrame, current: DataFrame, call_date, period=config.PERIOD) -> DataFrame:
    """What was called Commit and Best Case on ``call_date`` against what was won in ``period``."""
    called = open_rows_on(merged, call_date).filter(st.in_range(F.col("close_date"), period))
    cat = F.col("forecast_category")
    calls = called.groupBy("owner_id").agg(
        F.sum(F.when(cat == "Commit", F.col("amount"))).alias("_commit"),
        F.sum(F.when(cat == "Best Case", F.col("amount"))).alias("_best"),
    )
    won = current.filter((F.col("deal_stage") == st.WON) & st.in_range(F.col("close_date"), period))
    actual = won.groupBy("owner_id").agg(F.sum("deal_amount").alias("_won"))
    converted = (
        called.filter(cat == "Commit").select("deal_id", "owner_id")
        .join(won.select("deal_id", "deal_amount"), "deal_id")
        .groupBy("owner_id").agg(F.sum("deal_amount").alias("_conv"))
    )
    j = calls.join(actual, "owner_id", "full").join(converted, "owner_id", "left").filter(F.col("owner_id").isNotNull())
    commit = _zero(F.col("_commit"))
    return j.select(
        "owner_id",
        commit.cast(CENTS_SUM).alias("called_commit"),
        _zero(F.col("_best")).cast(CENTS_SUM).alias("called_best_case"),
        _zero(F.col("_won")).cast(CENTS_SUM).alias("actual_won"),
        _zero(F.col("_conv")).cast(CENTS_SUM).alias("commit_converted"),
        rounded_ratio(_zero(F.col("_won")), commit).alias("accuracy_pct"),
    )


def segment_quota_coverage(owners_now: DataFrame, merged: DataFrame, current: DataFrame, targets: DataFrame,
                           year: int, quarter: int, bounds, latest=config.LATEST,
                           max_target=config.MAX_TARGET) -> DataFrame:
    """Per sales segment: open and won amount closing in a quarter against the segment's summed quota.

    Reps are the current owner rows; a deal counts for the segment of its
    owner.  Open rows are weighted with the fixed category weights, rounded
    per row.  Deal amounts are summed per owner first, then joined to the reps.
    """
    in_q = st.in_range(F.col("close_date"), bounds)
    wp = st.category_weight(F.col("forecast_category"))
    book = open_rows_on(merged, latest).filter(in_q).groupBy("owner_id").agg(
        F.sum("amount").alias("_open"), F.sum(weighted(F.col("amount"), wp)).alias("_weighted"),
        F.count("*").alias("_deals"),
    )
    won = current.filter((F.col("deal_stage") == st.WON) & in_q).groupBy("owner_id").agg(
        F.sum("deal_amount").alias("_won")
    )
    quota = rep_quarter_targets(targets).filter(
        (F.col("fiscal_year") == year) & (F.col("fiscal_quarter") == quarter)
    ).select("owner_id", F.col("target_amount").alias("_quota"))
    reps = owners_now.select("owner_id", F.col("segment").alias("sales_segment"))
    j = reps.join(book, "owner_id", "left").join(won, "owner_id", "left").join(quota, "owner_id", "left")
    out = j.groupBy("sales_segment").agg(
        F.count("*").alias("reps"),
        F.count("_quota").alias("reps_with_quota"),
        F.count_if(F.col("_quota") > F.lit(max_target)).alias("unrealistic_quota_reps"),
        _zero(F.sum("_deals")).cast("long").alias("open_deals"),
        _zero(F.sum("_open")).cast(CENTS_SUM).alias("open_amount"),
        _zero(F.sum("_weighted")).cast("decimal(38,0)").alias("weighted_open_amount"),
        _zero(F.sum("_won")).cast(CENTS_SUM).alias("won_amount"),
        F.sum("_quota").cast(CENTS_SUM).alias("quota_amount"),
    )
    return out.withColumn(
        "coverage_ratio",
        rounded_ratio(F.col("open_amount") + F.col("won_amount"), F.col("quota_amount"), factor=1, digits=2),
    )
