"""The open book: open deals of one snapshot week, their scores and summaries.

``snap``, ``deals`` and ``owners`` are the cleaned tables; ``merged`` is the
deduplicated snapshot history (see ``operators.merge.merge_snapshots``) and
``current`` one row per deal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.functions.dates import days_between
from quotaline.functions.numeric import rounded_ratio

MONEY_SUM = "decimal(38,9)"
CENTS_SUM = "decimal(38,2)"
WHOLE = "decimal(38,0)"

BOOK_COLUMNS = [
    "deal_id", "owner_id", "stage", "forecast_category", "amount", "close_date",
    "account_industry", "account_region", "account_size", "deal_source", "deal_type",
    "owner_name", "sales_segment", "rep_is_active",
]


def on_week(df: DataFrame, day) -> DataFrame:
    """Rows of snapshot week ``day``; ``None`` means the newest week in the whole table.

    The newest week is found with a one-row aggregate joined on the date, so
    the plan stays lazy (a stored table partitioned by week is pruned at run
    time) and it is never each deal's own latest row.
    """
    if day is not None:
        return df.filter(F.col("snapshot_date") == F.lit(day))
    newest = df.agg(F.max("snapshot_date").alias("snapshot_date"))
    return df.join(newest, "snapshot_date")


def open_book_deals(snap: DataFrame, deals: DataFrame, owners: DataFrame | None, latest=config.LATEST) -> DataFrame:
    """Open rows of the latest snapshot week with account attributes and the week's rep.

    Stage, amount, category, close date and owner come from the snapshot.
    Every match multiplies rows.  ``latest=None`` takes the newest week present;
    without ``owners`` the columns that describe the rep are left out.
    """
    book = on_week(snap, latest).filter(F.col("is_open")).select(
        "deal_id", "owner_id", "stage", "forecast_category", "amount", "close_date"
    )
    accounts = deals.select(
        "deal_id", "account_industry", "account_region", "account_size", "deal_source", "deal_type"
    )
    # The deal file looks small when few of its columns are read, but it has a row per deal: never broadcast it.
    book = book.join(accounts.hint("merge"), "deal_id", "left")
    if owners is None:
        return book.select(*BOOK_COLUMNS[:-3])
    return book.join(_reps(owners), "owner_id", "left").select(*BOOK_COLUMNS)


def _reps(owners: DataFrame) -> DataFrame:
    return owners.select("owner_id", "owner_name", "sales_segment", F.col("is_active").alias("rep_is_active"))


def risk_label(days, risk_days=config.RISK_DAYS):
    soon, track = risk_days
    return (
        F.when(days < 0, F.lit("Overdue"))
        .when(days <= soon, F.lit("Closing Soon"))
        .when(days <= track, F.lit("On Track"))
        .otherwise(F.lit("Future"))
    )


def weighted(amount, weight):
    """Amount times win probability, rounded half away from zero to whole units."""
    return F.round(amount * weight, 0).cast(WHOLE)


def score_open_book(
    book: DataFrame,
    weights=None,
    other_weight=None,
    as_of=config.AS_OF,
    risk_days=config.RISK_DAYS,
    next_period=config.NEXT_PERIOD,
) -> DataFrame:
    """Adds win probability, weighted amount, days to close, close-date risk and next-period flag."""
    wp = st.category_weight(F.col("forecast_category"), weights, other_weight)
    days = days_between(F.col("close_date"), F.lit(as_of))
    return book.select(
        *book.columns,
        wp.alias("win_probability"),
        weighted(F.col("amount"), wp).alias("weighted_amount"),
        days.alias("days_to_close"),
        risk_label(days, risk_days).alias("close_date_risk"),
        st.in_range(F.col("close_date"), next_period).alias("closes_next_period"),
    )


def _is(cat):
    return F.col("forecast_category") == F.lit(cat)


def _sum_if(cond, col, out=MONEY_SUM):
    return F.sum(F.when(cond, F.col(col)).otherwise(0)).cast(out)


def weighted_forecast(scored: DataFrame, baseline=config.BASELINE) -> DataFrame:
    """One row: raw and weighted totals, category splits, next-period amounts, risk counts, coverage."""
    realistic = F.col("forecast_category").isin("Commit", "Best Case")
    nxt = F.col("closes_next_period")
    # Deals are counted by their first row.  A distinct count beside the sums would keep all sums for every deal in memory.
    first = F.row_number().over(Window.partitionBy("deal_id").orderBy("deal_id")) == 1
    out = scored.withColumn("first_of_deal", first & F.col("deal_id").isNotNull()).agg(
        F.count_if("first_of_deal").alias("total_open_deals"),
        F.sum("amount").cast(MONEY_SUM).alias("total_pipeline"),
        F.sum("weighted_amount").cast(WHOLE).alias("total_weighted_pipeline"),
        _sum_if(_is("Commit"), "amount").alias("commit_pipeline"),
        _sum_if(_is("Best Case"), "amount").alias("best_case_pipeline"),
        _sum_if(_is("Pipeline"), "amount").alias("pipeline_pipeline"),
        _sum_if(_is("Commit"), "weighted_amount", WHOLE).alias("commit_weighted"),
        _sum_if(_is("Best Case"), "weighted_amount", WHOLE).alias("best_case_weighted"),
        _sum_if(_is("Pipeline"), "weighted_amount", WHOLE).alias("pipeline_weighted"),
        _sum_if(realistic, "amount").alias("realistic_forecast"),
        F.sum("weighted_amount").cast(WHOLE).alias("weighted_forecast"),
        F.count_if(F.col("close_date_risk") == "Overdue").alias("overdue_deals"),
        F.count_if(F.col("close_date_risk") == "Closing Soon").alias("closing_soon_deals"),
        F.count_if(F.col("rep_is_active") == F.lit(False)).alias("orphaned_deals"),
        _sum_if(nxt, "amount").alias("next_period_pipeline"),
        _sum_if(nxt, "weighted_amount", WHOLE).alias("next_period_weighted"),
    )
    return out.withColumn(
        "pipeline_coverage_ratio",
        rounded_ratio(F.col("total_pipeline"), F.lit(baseline), factor=1, digits=1),
    )


def _category_order():
    return (
        F.when(_is("Commit"), 1).when(_is("Best Case"), 2).when(_is("Pipeline"), 3).otherwise(4)
    )


def _size_measures():
    return [
        F.countDistinct("deal_id").alias("total_deals"),
        F.sum("amount").cast(MONEY_SUM).alias("total_pipeline"),
    ]


def open_book_by_category(scored: DataFrame) -> DataFrame:
    return open_book_by_category_order(
        scored.groupBy("forecast_category").agg(
            *_size_measures(),
            F.sum("weighted_amount").cast(WHOLE).alias("weighted_pipeline"),
            F.round(F.avg("amount"), 0).cast(WHOLE).alias("avg_deal_size"),
        )
    )


def open_book_by_category_order(df: DataFrame) -> DataFrame:
    """Commit, Best Case, Pipeline, then the other categories."""
    return df.orderBy(_category_order(), F.col("forecast_category").asc_nulls_last())


REP_KEYS = ["owner_id", "owner_name", "sales_segment", "rep_is_active"]


def _with_reps(per_owner: DataFrame, owners: DataFrame, keys: list[str], same: list[str]) -> DataFrame:
    """Sums per owner with the rep's attributes; k equal owner rows count each deal k times, but not in ``same``.

    Deals are summed before the join, so an account that owns a large share of
    them sends few rows.
    """
    sums = [c for c in per_owner.columns if c not in keys and c != "owner_id"]
    return (
        per_owner.join(_reps(owners), "owner_id", "left").groupBy(*REP_KEYS, *keys)
        .agg(*[(F.max(c) if c in same else F.sum(c)).cast(per_owner.schema[c].dataType).alias(c) for c in sums])
    )


def open_book_by_rep(scored: DataFrame, owners: DataFrame) -> DataFrame:
    """Summaries per rep and category of a scored book without rep columns."""
    per_owner = scored.groupBy("owner_id", "forecast_category").agg(
        *_size_measures(),
        F.sum("weighted_amount").cast(WHOLE).alias("weighted_pipeline"),
        F.round(F.avg("amount"), 0).cast(WHOLE).alias("avg_deal_size"),
    )
    return _with_reps(per_owner, owners, ["forecast_category"], ["total_deals", "avg_deal_size"]).orderBy(
        F.desc_nulls_last("total_pipeline"), *REP_KEYS, "forecast_category"
    )


def open_book_coverage(book: DataFrame) -> DataFrame:
    return book.agg(
        F.countDistinct("deal_id").alias("total_open_deals"),
        F.sum("amount").cast(MONEY_SUM).alias("total_pipeline"),
        _sum_if(_is("Commit"), "amount").alias("commit_pipeline"),
        _sum_if(_is("Best Case"), "amount").alias("best_case_pipeline"),
        _sum_if(_is("Pipeline"), "amount").alias("pipeline_pipeline"),
        _sum_if(F.col("forecast_category").isin("Commit", "Best Case"), "amount").alias("realistic_forecast"),
    )


def open_book_deal_sizes(book: DataFrame) -> DataFrame:
    return (
        book.groupBy("forecast_category")
        .agg(
            *_size_measures(),
            F.round(F.avg("amount"), 0).cast(WHOLE).alias("avg_deal_size"),
            F.min("amount").alias("min_deal_size"),
            F.max("amount").alias("max_deal_size"),
        )
        .orderBy(F.desc_nulls_last("total_pipeline"), "forecast_category")
    )


def open_book_by_stage(book: DataFrame) -> DataFrame:
    return book.groupBy("stage").agg(*_size_measures()).orderBy(F.desc_nulls_last("total_pipeline"), "stage")


def rep_commit_summary(book: DataFrame, owners: DataFrame) -> DataFrame:
    """Per rep the Commit and Best Case part of a book without rep columns."""
    per_owner = book.groupBy("owner_id").agg(
        *_size_measures(),
        F.count_if(_is("Commit")).alias("commit_deals"),
        _sum_if(_is("Commit"), "amount").alias("commit_pipeline"),
        F.count_if(_is("Best Case")).alias("best_case_deals"),
        _sum_if(_is("Best Case"), "amount").alias("best_case_pipeline"),
    )
    return _with_reps(per_owner, owners, [], ["total_deals"])


# ------------------------------------------------------- merged snapshot history


def open_rows_on(merged: DataFrame, day) -> DataFrame:
    """Merged snapshot rows on ``day`` (``None``: the newest week) whose canonical stage is open."""
    return on_week(merged, day).filter(st.is_open_canonical(F.col("stage")))


def orphaned_open_deals(merged: DataFrame, owners_now: DataFrame, latest=config.LATEST) -> DataFrame:
    """Open deals of the latest week whose owner is missing, unknown or departed."""
    reps = owners_now.select(F.col("owner_id").alias("_oid"), F.col("is_active").alias("_active"))
    book = open_rows_on(merged, latest).join(reps, F.col("owner_id") == F.col("_oid"), "left")
    reason = (
        F.when(F.col("owner_id").isNull(), F.lit("no_owner"))
        .when(F.col("_oid").isNull(), F.lit("unknown_owner"))
        .when(~F.col("_active"), F.lit("departed"))
    )
    return (
        book.select("deal_id", "owner_id", "stage", "amount", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def top_open_deals_per_rep(merged: DataFrame, latest=config.LATEST, k: int = 5) -> DataFrame:
    """Each owner's ``k`` largest open deals in the latest week (ties: smaller deal id first).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per owner inside
    each partition before the shuffle, so an owner with a huge book does not
    send all of it to one task.
    """
    rows = open_rows_on(merged, latest).filter(F.col("owner_id").isNotNull() & F.col("amount").isNotNull())
    w = Window.partitionBy("owner_id").orderBy(F.desc("amount"), "deal_id")
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("owner_id", F.col("rank").cast("int").alias("rank"), "deal_id", "amount", "stage", "close_date")
    )


# Regions with their own pivot column; all other values, NULL included, go to other_regions.
PIVOT_REGIONS = [("north_america", "North America"), ("emea", "EMEA"), ("latam", "LATAM")]


def open_book_region_pivot(merged: DataFrame, current: DataFrame, latest=config.LATEST) -> DataFrame:
    accounts = current.select("deal_id", "account_industry", "account_region")
    rows = open_rows_on(merged, latest).select("deal_id", "amount").join(accounts, "deal_id", "left")
    region = F.col("account_region")
    named = [F.coalesce(F.sum(F.when(region == F.lit(v), F.col("amount"))), F.lit(0)).cast(CENTS_SUM).alias(n)
             for n, v in PIVOT_REGIONS]
    other = ~F.coalesce(region.isin(*[v for _, v in PIVOT_REGIONS]), F.lit(False))
    out = rows.groupBy(F.coalesce("account_industry", F.lit("Unknown")).alias("account_industry")).agg(
        *named,
        F.coalesce(F.sum(F.when(other, F.col("amount"))), F.lit(0)).cast(CENTS_SUM).alias("other_regions"),
    )
    total = sum((F.col(n) for n, _ in PIVOT_REGIONS), F.col("other_regions"))
    return out.withColumn("total", total.cast(CENTS_SUM))


def open_amount_quantiles(merged: DataFrame, latest=config.LATEST, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of open amounts per category in the latest week.

    ``percentile_approx`` returns observed values (never interpolated) within
    ``1 / accuracy`` of the requested rank, from a mergeable sketch per group.
    """
    rows = open_rows_on(merged, latest).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    return rows.groupBy("forecast_category").agg(F.count("*").alias("open_deals"), q.alias("_q")).select(
        "forecast_category", "open_deals",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


def weekly_open_book_history(
    merged: DataFrame, weights=None, other_weight=None, by: tuple[str, ...] = (), over_all: tuple[Column, ...] = ()
) -> DataFrame:
    """The open book of every snapshot week, and of the further columns ``by``: deals, raw and weighted amount, Commit and Best Case.

    ``over_all`` adds aggregates over all rows, whatever their stage; weeks without open deals are then listed too, with zeros.
    """
    wp = st.category_weight(F.col("forecast_category"), weights, other_weight)
    is_open = st.is_open_canonical(F.col("stage"))
    amount = F.when(is_open, F.col("amount")) if over_all else F.col("amount")
    rows = merged if over_all else merged.filter(is_open)
    return rows.groupBy("snapshot_date", *by).agg(
        F.count_if(is_open).alias("open_deals"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(CENTS_SUM).alias("open_amount"),
        F.coalesce(F.sum(weighted(amount, wp)), F.lit(0)).cast(WHOLE).alias("weighted_amount"),
        F.coalesce(F.sum(F.when(_is("Commit"), amount)), F.lit(0)).cast(CENTS_SUM).alias("commit_amount"),
        F.coalesce(F.sum(F.when(_is("Best Case"), amount)), F.lit(0)).cast(CENTS_SUM).alias("best_case_amount"),
        *over_all,
    )


def weighted_forecast_history(merged: DataFrame, weights=None, other_weight=None, soon_days: int = 30) -> DataFrame:
    """The weighted forecast and close-date risk recomputed as of every snapshot week."""
    wp = st.category_weight(F.col("forecast_category"), weights, other_weight)
    day = F.col("snapshot_date")
    close = F.col("close_date")
    next_q = F.add_months(F.trunc(day, "quarter"), 3)
    in_next_q = close.isNotNull() & (close >= next_q) & (close < F.add_months(next_q, 3))
    ahead = F.datediff(close, day)
    rows = merged.filter(st.is_open_canonical(F.col("stage")))
    return rows.groupBy("snapshot_date").agg(
        F.count("*").alias("open_deals"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(CENTS_SUM).alias("total_amount"),
        F.coalesce(F.sum(weighted(F.col("amount"), wp)), F.lit(0)).cast(WHOLE).alias("weighted_amount"),
        F.count_if(close < day).alias("overdue_deals"),
        F.count_if((ahead >= 0) & (ahead <= soon_days)).alias("closing_soon_deals"),
        F.coalesce(F.sum(F.when(in_next_q, F.col("amount"))), F.lit(0)).cast(CENTS_SUM).alias("next_quarter_amount"),
    )


MOVEMENTS = ["new", "won", "lost", "dropped", "increased", "decreased", "unchanged"]


def open_book_waterfall(merged: DataFrame, start, end) -> DataFrame:
    """How the open book moved from ``start`` to ``end``; all seven movements, 0 when empty."""
    s = open_rows_on(merged, start).select("deal_id", F.coalesce("amount", F.lit(0)).alias("a0"))
    e = open_rows_on(merged, end).select("deal_id", F.coalesce("amount", F.lit(0)).alias("a1"))
    # Latest stage on or before ``end`` of deals open at start.
    last = (
        merged.filter(F.col("snapshot_date") <= F.lit(end))
        .join(s.select("deal_id"), "deal_id", "left_semi")
        .groupBy("deal_id")
        .agg(F.max(F.struct("snapshot_date", "stage")).alias("_l"))
        .select("deal_id", F.col("_l.stage").alias("end_stage"))
    )
    both = s.join(e, "deal_id", "full").join(last, "deal_id", "left")
    a0, a1 = F.col("a0"), F.col("a1")
    movement = (
        F.when(a0.isNull(), F.lit("new"))
        .when(a1.isNull() & (F.col("end_stage") == st.WON), F.lit("won"))
        .when(a1.isNull() & (F.col("end_stage") == st.LOST), F.lit("lost"))
        .when(a1.isNull(), F.lit("dropped"))
        .when(a1 > a0, F.lit("increased"))
        .when(a1 < a0, F.lit("decreased"))
        .otherwise(F.lit("unchanged"))
    )
    change = F.coalesce(a1, F.lit(0)) - F.coalesce(a0, F.lit(0))
    moved = both.groupBy(movement.alias("movement")).agg(
        F.count("*").alias("deals"), F.sum(change).alias("amount_change")
    )
    spark = merged.sparkSession
    spine = spark.createDataFrame([(m, i) for i, m in enumerate(MOVEMENTS)], "movement string, _o int")
    return (
        spine.join(moved, "movement", "left")
        .orderBy("_o")
        .select(
            "movement",
            F.coalesce("deals", F.lit(0)).cast("long").alias("deals"),
            F.coalesce("amount_change", F.lit(0)).cast(CENTS_SUM).alias("amount_change"),
        )
    )
