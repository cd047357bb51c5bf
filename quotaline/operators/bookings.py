"""Bookings, sales-cycle and quota reports over deals.

``deals`` and ``owners`` are the cleaned tables (see ``operators.cleaning``);
``current`` is one row per deal (see ``operators.merge.current_deals``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import days_between, week_start
from quotaline.functions.numeric import rounded_ratio
from quotaline.operators.cleaning import parse_quarter

MONEY_SUM = "decimal(38,9)"
CENTS_SUM = "decimal(38,2)"

BOOKING_COLUMNS = [
    "deal_id", "owner_id", "deal_stage", "deal_amount", "account_industry", "account_region",
    "account_size", "deal_source", "deal_type", "close_date", "is_won", "is_lost", "is_open",
    "deal_age_days",
]


def _rep_attributes(owners: DataFrame) -> DataFrame:
    return owners.select("owner_id", "owner_name", "sales_segment", F.col("is_active").alias("rep_is_active"))


def period_bookings(deals: DataFrame, owners: DataFrame, period=config.PERIOD) -> DataFrame:
    """Every deal closing in ``period`` (won, lost or open) with its rep; k owner rows give k rows."""
    closing = deals.filter(st.in_range(F.col("close_date"), period)).select(*BOOKING_COLUMNS)
    return closing.join(_rep_attributes(owners), "owner_id", "left").select(
        *BOOKING_COLUMNS, "owner_name", "sales_segment", "rep_is_active"
    )


def _won_lost_measures():
    return [
        F.count_if(F.col("is_won")).alias("deals_won"),
        F.count_if(F.col("is_lost")).alias("deals_lost"),
        F.sum(F.when(F.col("is_won"), F.col("deal_amount")).otherwise(0)).cast(MONEY_SUM).alias("won_revenue"),
        F.sum(F.when(F.col("is_lost"), F.col("deal_amount")).otherwise(0)).cast(MONEY_SUM).alias("lost_revenue"),
    ]


def bookings_by_rep(deals: DataFrame, owners: DataFrame, period=config.PERIOD) -> DataFrame:
    """Won and lost deals and revenue of ``period`` per rep; k equal owner rows count each deal k times.

    Deals are summed per owner before the join, so an account that owns a
    large share of them sends one row per task through the shuffle.
    """
    per_owner = (
        deals.filter(st.in_range(F.col("close_date"), period))
        .groupBy("owner_id")
        .agg(*_won_lost_measures(), F.sum("deal_age_days").alias("_days"), F.count("deal_age_days").alias("_aged"))
    )
    return (
        per_owner.join(_rep_attributes(owners), "owner_id", "left")
        .groupBy("owner_id", "owner_name", "sales_segment", "rep_is_active")
        .agg(
            F.sum("deals_won").alias("deals_won"),
            F.sum("deals_lost").alias("deals_lost"),
            F.sum("won_revenue").cast(MONEY_SUM).alias("won_revenue"),
            F.sum("lost_revenue").cast(MONEY_SUM).alias("lost_revenue"),
            F.round(F.sum("_days") / F.sum("_aged"), 0).alias("avg_deal_age_days"),
        )
    )


def bookings_by_market(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("account_industry", "account_region").agg(*_won_lost_measures())


def bookings_total(bookings: DataFrame) -> DataFrame:
    won, lost, won_rev, lost_rev = _won_lost_measures()
    return bookings.agg(
        won.alias("total_deals_won"),
        lost.alias("total_deals_lost"),
        won_rev.alias("total_won_revenue"),
        lost_rev.alias("total_lost_revenue"),
        F.sum("deal_amount").cast(MONEY_SUM).alias("total_pipeline_revenue"),
    )


def target_attainment(bookings: DataFrame, target=config.BOOKINGS_TARGET) -> DataFrame:
    """Won revenue against a bookings target: the gap and the miss in percent."""
    won = bookings.agg(
        F.coalesce(F.sum(F.when(F.col("is_won"), F.col("deal_amount"))), F.lit(0)).cast("decimal(37,9)").alias("w")
    )
    tgt = F.lit(target).cast("decimal(37,9)")
    gap = (tgt - F.col("w")).cast(MONEY_SUM)
    return won.select(
        F.col("w").cast(MONEY_SUM).alias("won_revenue"),
        tgt.cast(MONEY_SUM).alias("target_amount"),
        gap.alias("gap"),
        rounded_ratio(tgt - F.col("w"), tgt).alias("miss_pct"),
    )


def closed_deals_with_reps(deals: DataFrame, owners: DataFrame) -> DataFrame:
    """Closed deals (exact stage names) with a positive age, with their reps."""
    closed = deals.filter(
        F.col("deal_stage").isin(st.WON, st.LOST) & (F.col("deal_age_days") > 0)
    )
    return closed.join(_rep_attributes(owners), "owner_id", "left")


def _cycle_measures():
    return [
        F.countDistinct("deal_id").alias("total_deals"),
        F.count_if(F.col("is_won")).alias("deals_won"),
        F.count_if(F.col("is_lost")).alias("deals_lost"),
    ]


def sales_cycle_by_segment(deals: DataFrame, owners: DataFrame) -> DataFrame:
    age = F.col("deal_age_days")
    out = closed_deals_with_reps(deals, owners).groupBy("sales_segment", "deal_type").agg(
        *_cycle_measures(),
        F.round(F.avg(age), 0).alias("avg_days_to_close"),
        F.min(age).alias("min_days_to_close"),
        F.max(age).alias("max_days_to_close"),
        F.round(F.avg(F.when(F.col("is_won"), age)), 0).alias("avg_days_won_deals"),
        F.round(F.avg(F.when(F.col("is_lost"), age)), 0).alias("avg_days_lost_deals"),
        F.round(F.avg("deal_amount"), 0).cast("decimal(38,0)").alias("avg_deal_size"),
    )
    out = out.withColumn("win_rate_pct", rounded_ratio(F.col("deals_won"), F.col("total_deals")))
    return out.orderBy(F.desc_nulls_last("avg_days_to_close"), "sales_segment", "deal_type")


def sales_cycle_by_market(deals: DataFrame, owners: DataFrame) -> DataFrame:
    out = closed_deals_with_reps(deals, owners).groupBy("account_industry", "account_region").agg(
        *_cycle_measures(),
        F.round(F.avg("deal_age_days"), 0).alias("avg_days_to_close"),
        F.round(F.avg("deal_amount"), 0).cast("decimal(38,0)").alias("avg_deal_size"),
    )
    out = out.withColumn("win_rate_pct", rounded_ratio(F.col("deals_won"), F.col("total_deals")))
    return out.orderBy(F.desc_nulls_last("avg_days_to_close"), "account_industry", "account_region")


# ---------------------------------------------------------------- current deals


def _won(current: DataFrame) -> DataFrame:
    return current.filter(F.col("deal_stage") == F.lit(st.WON))


def _closed(current: DataFrame) -> DataFrame:
    return current.filter(F.col("deal_stage").isin(st.WON, st.LOST))


def _sum0(col):
    return F.coalesce(F.sum(col), F.lit(0)).cast(CENTS_SUM)


def quarterly_bookings(current: DataFrame) -> DataFrame:
    """Won and lost deals and revenue per calendar quarter of close and owner, all history."""
    won = F.col("deal_stage") == F.lit(st.WON)
    lost = F.col("deal_stage") == F.lit(st.LOST)
    return (
        _closed(current)
        .filter(F.col("close_date").isNotNull())
        .groupBy(
            F.year("close_date").alias("close_year"),
            F.quarter("close_date").alias("close_quarter"),
            "owner_id",
        )
        .agg(
            F.count_if(won).alias("deals_won"),
            F.count_if(lost).alias("deals_lost"),
            _sum0(F.when(won, F.col("deal_amount"))).alias("won_revenue"),
            _sum0(F.when(lost, F.col("deal_amount"))).alias("lost_revenue"),
        )
    )


def rep_quarter_targets(targets: DataFrame) -> DataFrame:
    """Largest quota per rep and fiscal quarter (owner and quarter present)."""
    year, qtr = parse_quarter(F.col("quarter"))
    return (
        targets.filter(F.col("owner_id").isNotNull() & F.col("quarter").isNotNull())
        .select("owner_id", year.alias("fiscal_year"), qtr.alias("fiscal_quarter"), "target_amount")
        .groupBy("owner_id", "fiscal_year", "fiscal_quarter")
        .agg(F.max("target_amount").alias("target_amount"))
    )


def bookings_vs_targets(current: DataFrame, targets: DataFrame, max_target=config.MAX_TARGET) -> DataFrame:
    """Each rep's quarterly won revenue against that quarter's quota."""
    won = (
        _won(current)
        .filter(F.col("owner_id").isNotNull() & F.col("close_date").isNotNull())
        .groupBy(
            "owner_id",
            F.year("close_date").cast("long").alias("fiscal_year"),
            F.quarter("close_date").cast("long").alias("fiscal_quarter"),
        )
        .agg(F.sum("deal_amount").alias("won"))
    )
    keys = ["owner_id", "fiscal_year", "fiscal_quarter"]
    tgt = F.col("target_amount")
    return rep_quarter_targets(targets).join(won, keys, "left").select(
        *keys,
        tgt.cast("decimal(18,2)").alias("target_amount"),
        F.coalesce(F.col("won"), F.lit(0)).cast(CENTS_SUM).alias("won_revenue"),
        rounded_ratio(F.coalesce(F.col("won"), F.lit(0)), tgt).alias("attainment_pct"),
        (tgt.isNotNull() & (tgt > F.lit(max_target))).alias("is_unrealistic_target"),
    )


def top_reps_by_bookings(current: DataFrame, period=config.PERIOD, k: int = 10) -> DataFrame:
    """The ``k`` owners with the most won revenue in ``period``; ties go to the smaller id."""
    per_owner = (
        _won(current)
        .filter(F.col("owner_id").isNotNull() & st.in_range(F.col("close_date"), period))
        .groupBy("owner_id")
        .agg(
            F.sum(F.coalesce(F.col("deal_amount"), F.lit(0))).cast(CENTS_SUM).alias("won_revenue"),
            F.count("*").alias("deals_won"),
        )
    )
    top = per_owner.orderBy(F.desc("won_revenue"), "owner_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("won_revenue"), "owner_id"))
    return top.select(rank.cast("int").alias("rank"), "owner_id", "won_revenue", "deals_won")


def rolling_bookings(
    current: DataFrame,
    first_week: dt.date = dt.date(2024, 1, 1),
    last_week: dt.date = config.LATEST,
    trailing_weeks: int = 13,
) -> DataFrame:
    """Weekly won revenue (Monday weeks) with a trailing total over ``trailing_weeks`` weeks."""
    spark = current.sparkSession
    weeks = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    won = (
        _won(current)
        .filter(F.col("close_date").between(F.lit(first_week), F.lit(last_week + dt.timedelta(days=6))))
        .groupBy(week_start(F.col("close_date")).alias("week_start"))
        .agg(F.sum("deal_amount").alias("rev"), F.count("*").alias("n"))
    )
    w = Window.orderBy("week_start").rowsBetween(-(trailing_weeks - 1), 0)
    weekly = weeks.join(won, "week_start", "left").select(
        "week_start",
        F.coalesce(F.col("rev"), F.lit(0)).cast(CENTS_SUM).alias("won_revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("deals_won"),
    )
    return weekly.withColumn("trailing_13w", F.sum("won_revenue").over(w).cast(CENTS_SUM))


def new_deal_creation_trend(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("created_date").isNotNull())
        .groupBy(week_start(F.col("created_date")).alias("week_start"), "deal_source")
        .agg(F.count("*").alias("deals_created"), _sum0(F.col("deal_amount")).alias("amount_created"))
    )


def bookings_rollup(current: DataFrame, period=config.PERIOD) -> DataFrame:
    """Period won revenue per region and industry, region subtotals and a grand total."""
    won = _won(current).filter(st.in_range(F.col("close_date"), period)).select(
        F.coalesce("account_region", F.lit("Unknown")).alias("account_region"),
        F.coalesce("account_industry", F.lit("Unknown")).alias("account_industry"),
        "deal_amount",
    )
    measures = [F.count("*").alias("deals_won"), _sum0(F.col("deal_amount")).alias("won_revenue")]
    levels = (
        won.rollup("account_region", "account_industry")
        .agg(*measures, F.grouping_id().alias("_g"))
        .filter(F.col("_g") < 3)
        .select(
            F.when(F.col("_g") == 0, F.lit("detail")).otherwise(F.lit("region")).alias("rollup_level"),
            "account_region", "account_industry", "deals_won", "won_revenue",
        )
    )
    total = won.agg(*measures).select(
        F.lit("total").alias("rollup_level"),
        F.lit(None).cast("string").alias("account_region"),
        F.lit(None).cast("string").alias("account_industry"),
        "deals_won", "won_revenue",
    )
    return levels.unionByName(total)


# Deal-size bands: name and lower bound in USD, ascending.
SIZE_BANDS = [("under_10k", None), ("10k_50k", 10000), ("50k_100k", 50000), ("100k_500k", 100000), ("500k_plus", 500000)]


def _band(col, bands):
    out = None
    for name, lower in reversed(bands):
        cond = F.lit(True) if lower is None else col >= F.lit(lower)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _win_rate_measures(won):
    return [
        F.count("*").alias("closed_deals"),
        F.count_if(won).alias("won_deals"),
    ]


def deal_size_bands(current: DataFrame) -> DataFrame:
    won = F.col("deal_stage") == F.lit(st.WON)
    return (
        _closed(current)
        .filter(F.col("deal_amount").isNotNull())
        .groupBy(_band(F.col("deal_amount"), SIZE_BANDS).alias("size_band"))
        .agg(*_win_rate_measures(won), _sum0(F.when(won, F.col("deal_amount"))).alias("won_revenue"))
        .select(
            "size_band", "closed_deals", "won_deals",
            rounded_ratio(F.col("won_deals"), F.col("closed_deals")).alias("win_rate_pct"),
            "won_revenue",
        )
    )


# Tenure bands: name and lower bound in days, ascending; NULL or negative tenure is 'unknown'.
TENURE_BANDS = [("under_1y", 0), ("1y_2y", 365), ("2y_4y", 730), ("4y_plus", 1460)]


def tenure_band_performance(current: DataFrame, owners_now: DataFrame, as_of=config.AS_OF) -> DataFrame:
    """Win rate of closed deals by the owning rep's tenure band.

    Deals are counted per owner before the join with the reps, so the join
    and its shuffle see one row per owner however many deals an owner holds.
    """
    won = F.col("deal_stage") == F.lit(st.WON)
    tenure = days_between(F.coalesce("role_end_date", F.lit(as_of)), F.col("role_start_date"))
    band = F.when(tenure.isNull() | (tenure < 0), F.lit("unknown")).otherwise(_band(tenure, TENURE_BANDS))
    reps = owners_now.select("owner_id", band.alias("tenure_band"))
    per_owner = _closed(current).filter(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count("*").alias("_closed"), F.count_if(won).alias("_won")
    )
    return (
        per_owner.join(reps, "owner_id", "inner")
        .groupBy("tenure_band")
        .agg(
            F.countDistinct("owner_id").alias("reps"),
            F.sum("_closed").cast("long").alias("closed_deals"),
            F.sum("_won").cast("long").alias("won_deals"),
        )
        .select(
            "tenure_band", "reps", "closed_deals", "won_deals",
            rounded_ratio(F.col("won_deals"), F.col("closed_deals")).alias("win_rate_pct"),
        )
    )


CUBE_ATTRIBUTES = ["account_industry", "account_region", "account_size", "deal_source"]


def win_rate_cube(current: DataFrame) -> DataFrame:
    """Win rate for every combination of the four account attributes, with subtotals.

    Deals are counted per full combination first; only those counts are cubed.
    """
    won = F.col("deal_stage") == F.lit(st.WON)
    filled = _closed(current).select(
        *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in CUBE_ATTRIBUTES], won.alias("won")
    )
    counts = filled.groupBy(*CUBE_ATTRIBUTES).agg(*_win_rate_measures(F.col("won")))
    return (
        counts.cube(*CUBE_ATTRIBUTES)
        .agg(F.sum("closed_deals").alias("closed_deals"), F.sum("won_deals").alias("won_deals"))
        .select(
            *CUBE_ATTRIBUTES, "closed_deals", "won_deals",
            rounded_ratio(F.col("won_deals"), F.col("closed_deals")).alias("win_rate_pct"),
        )
    )


def target_growth_anomalies(
    targets: DataFrame, max_growth: float = 2.0, max_target=config.MAX_TARGET
) -> DataFrame:
    """Rep quotas that grow implausibly from one quarter to the next, or exceed ``max_target``."""
    per_q = rep_quarter_targets(targets.filter(F.col("target_amount").isNotNull()))
    idx = F.col("fiscal_year") * 4 + F.col("fiscal_quarter")
    w = Window.partitionBy("owner_id").orderBy(idx)
    paired = per_q.select(
        "owner_id", "fiscal_year", "fiscal_quarter", "target_amount",
        F.lag("target_amount").over(w).alias("previous_amount"),
        (idx - F.lag(idx).over(w)).alias("_step"),
    ).filter(F.col("_step") == 1)
    prev = F.col("previous_amount")
    growth = F.when(prev != 0, F.col("target_amount").cast("double") / prev.cast("double"))
    return (
        paired.withColumn("growth", growth)
        .filter((F.col("growth") > F.lit(max_growth)) | (F.col("target_amount") > F.lit(max_target)))
        .select(
            "owner_id", "fiscal_year", "fiscal_quarter",
            prev.cast("decimal(18,2)").alias("previous_amount"),
            F.col("target_amount").cast("decimal(18,2)").alias("target_amount"),
            "growth",
        )
    )


def quota_amendments(targets: DataFrame) -> DataFrame:
    """Rep-quarters whose target rows disagree on the amount: rows, distinct amounts, smallest, largest, spread.

    The largest amount is the one the other reports treat as the quota; the
    spread is (largest - smallest) / smallest in percent.
    """
    year, qtr = parse_quarter(F.col("quarter"))
    rows = targets.filter(F.col("owner_id").isNotNull() & F.col("quarter").isNotNull()).select(
        "owner_id", year.alias("fiscal_year"), qtr.alias("fiscal_quarter"), "target_amount"
    )
    out = rows.groupBy("owner_id", "fiscal_year", "fiscal_quarter").agg(
        F.count("*").alias("target_rows"),
        F.countDistinct("target_amount").alias("distinct_amounts"),
        F.min("target_amount").alias("min_amount"),
        F.max("target_amount").alias("max_amount"),
    ).filter(F.col("distinct_amounts") > 1)
    return out.withColumn(
        "spread_pct", rounded_ratio(F.col("max_amount") - F.col("min_amount"), F.col("min_amount"))
    )
