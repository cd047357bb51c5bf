"""Warning signs in a deal's history and which sequences of them come before a loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.operators.history import by_deal

LONGEST = 3


def warning_signs(merged: DataFrame) -> DataFrame:
    """Open weeks with one flag per sign: what got worse since the deal's last week in an open stage."""
    stage, category = st.stage_order(F.col("stage"), st.OPEN_STAGES), st.category_rank(F.col("forecast_category"))
    rows = merged.filter(st.is_open_canonical(F.col("stage"))).select(
        "deal_id", "snapshot_date", "amount", "close_date", "owner_id", stage.alias("stage"), category.alias("category")
    )

    def was(column: str):
        return F.lag(column).over(by_deal())

    signs = {
        "stage_back": F.col("stage") < was("stage"),
        "pushed_out": F.col("close_date") > was("close_date"),
        "amount_cut": F.col("amount") < was("amount"),
        "category_down": F.col("category") < was("category"),
        "owner_changed": F.col("owner_id") != was("owner_id"),
    }
    return rows.select("deal_id", "snapshot_date", *[F.coalesce(seen, F.lit(False)).alias(name) for name, seen in signs.items()])


def loss_warning_patterns(merged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """How often deals with a sequence of warning signs were lost, against other deals that came as far.

    A pattern is up to three signs in different weeks, whatever lies between.
    Each is grown from the one before it: of all places where a deal completes a
    pattern the earliest is enough to go on from, so a deal has each pattern at
    most once.  A deal's weeks are brought together once; its patterns are then
    found within its own row.
    """
    order = st.stage_order(F.col("stage"), st.OPEN_STAGES)
    last = F.max(F.struct("snapshot_date", "stage"))["stage"]
    closed = (
        merged.groupBy("deal_id").agg(last.alias("last"), F.max(order).alias("furthest"))
        .filter(F.col("last").isin(st.WON, st.LOST))
        .select("deal_id", "furthest", (F.col("last") == st.LOST).cast("int").alias("lost"))
    )
    signs = warning_signs(merged)
    names = signs.columns[2:]
    days = signs.filter(" OR ".join(names)).groupBy("deal_id").agg(*[F.collect_list(F.when(F.col(n), F.col("snapshot_date"))).alias(n) for n in names])

    def completed(patterns):
        return F.filter(F.array(*patterns), lambda p: p["done"].isNotNull())

    def longer(p):
        return completed([
            F.struct(F.concat(p["pattern"], F.lit(f" > {n}")).alias("pattern"), F.array_min(F.filter(n, lambda d: d > p["done"])).alias("done"))
            for n in names
        ])

    found = days.join(closed, "deal_id").withColumn(
        "grown_1", completed([F.struct(F.lit(n).alias("pattern"), F.array_min(n).alias("done")) for n in names])
    )
    for length in range(2, LONGEST + 1):
        found = found.withColumn(f"grown_{length}", F.flatten(F.transform(f"grown_{length - 1}", longer)))
    patterns = F.concat(*[F.col(f"grown_{length}")["pattern"] for length in range(1, LONGEST + 1)])
    # Few rows: one per stage.
    usual = closed.groupBy("furthest").agg(F.avg("lost").alias("usual"), F.count("*").alias("n"))
    usual = usual.withColumn("closed_deals", F.sum("n").over(Window.partitionBy(F.lit(0))))
    expected = F.sum(F.col("deals") * F.col("usual"))
    counts = (
        found.select("furthest", "lost", F.explode(patterns).alias("pattern"))
        .groupBy("pattern", "furthest").agg(F.count("*").alias("deals"), F.sum("lost").alias("lost_deals"))
    )
    return (
        counts.join(usual.withColumnRenamed("furthest", "stage"), F.col("furthest").eqNullSafe(F.col("stage")))
        .groupBy("pattern")
        .agg(F.sum("deals").alias("deals"), F.sum("lost_deals").alias("lost_deals"), expected.alias("expected_lost"),
             F.max("closed_deals").alias("closed_deals"))
        .filter(F.col("deals") >= min_share * F.col("closed_deals"))
        .select("pattern", "deals", "lost_deals", "expected_lost", F.try_divide("lost_deals", "expected_lost").alias("lift"))
    )
