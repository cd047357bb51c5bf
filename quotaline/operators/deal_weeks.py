"""What was known about each open deal in each week, as one table for training and testing deal models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.operators.history import by_deal

SO_FAR = (Window.unboundedPreceding, Window.currentRow)
BEFORE = (Window.unboundedPreceding, -1)
# The rows of a week are dealt out in this many parts, by owner.
WEEK_PARTS = 4


def _owner_record(merged: DataFrame) -> DataFrame:
    """Deals that each owner had closed and won before each week in which the owner has open deals; no row where there are none.

    Closings are counted per owner and week first, so the running sums see one
    row per week of the calendar, also for an owner of very many deals.
    """
    closing = F.col("stage").isin(st.WON, st.LOST)
    closed_before = F.count(F.when(closing, 1)).over(by_deal().rowsBetween(*BEFORE))
    weeks = merged.select(
        "owner_id", "snapshot_date", "stage", st.is_open_canonical(F.col("stage")).alias("is_open"), (closing & (closed_before == 0)).alias("closes")
    ).filter("owner_id IS NOT NULL AND (is_open OR closes)").groupBy("owner_id", "snapshot_date").agg(
        F.count_if("closes").alias("closed"), F.count_if(F.col("closes") & (F.col("stage") == st.WON)).alias("won"), F.max("is_open").alias("is_open")
    )
    earlier = Window.partitionBy("owner_id").orderBy("snapshot_date").rowsBetween(*BEFORE)
    return weeks.select(
        "owner_id", "snapshot_date", "is_open", F.sum("closed").over(earlier).alias("owner_closed"), F.sum("won").over(earlier).alias("owner_won")
    ).filter("is_open AND owner_closed > 0").drop("is_open")


def deal_week_features(merged: DataFrame) -> DataFrame:
    """One row per deal and week in an open stage; all but ``outcome`` comes from that week and earlier ones.

    Rows are dealt out by week and part of the owners, once for both the owners'
    records and the files of a table partitioned by week: each week is in at most
    ``WEEK_PARTS`` partitions.  The records come as further rows and not by a
    join, which would spread a week over all partitions.
    """
    is_open = st.is_open_canonical(F.col("stage"))
    known_close = F.when(is_open, F.col("close_date"))
    slip = F.datediff(known_close, F.last(known_close, ignorenulls=True).over(by_deal().rowsBetween(*BEFORE)))
    last_stage = F.last(F.struct("stage")).over(by_deal().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["stage"]
    before = F.last("stage", ignorenulls=True).over(by_deal().rowsBetween(*BEFORE))
    marked = merged.select(
        "deal_id", "snapshot_date", "stage", "amount", "owner_id", slip.alias("slip"), last_stage.alias("last_stage"),
        (F.col("stage").isNotNull() & ~before.eqNullSafe(F.col("stage"))).cast("int").alias("new_stay"),
    ).withColumn("stay", F.sum("new_stay").over(by_deal().rowsBetween(*SO_FAR)))
    so_far = by_deal().rowsBetween(*SO_FAR)
    pushed = F.when(F.col("slip") > 0, F.col("slip"))
    in_stay = Window.partitionBy("deal_id", "stay").orderBy("snapshot_date").rowsBetween(*SO_FAR)
    rows = marked.select(
        "deal_id", "snapshot_date", "stage", "amount", "owner_id",
        F.count("*").over(so_far).alias("weeks_seen"),
        F.count("stage").over(in_stay).alias("weeks_in_stage"),
        F.count(pushed).over(so_far).alias("pushes"),
        F.coalesce(F.sum(pushed).over(so_far), F.lit(0)).cast("bigint").alias("days_pushed"),
        F.first(F.when(is_open, F.col("amount")), ignorenulls=True).over(so_far).alias("first_amount"),
        F.when(F.col("last_stage").isin(st.WON, st.LOST), F.col("last_stage") == st.WON).alias("is_won"),
    ).filter(is_open)
    # Few deals change their amount, and a column of NULLs takes little room in the shuffle.
    rows = rows.withColumn("first_amount", F.nullif("first_amount", "amount"))
    # A deal without an owner has no record to meet, so those rows are dealt out by deal.
    part = F.pmod(F.hash(F.coalesce("owner_id", "deal_id")), F.lit(WEEK_PARTS))
    dealt = rows.unionByName(_owner_record(merged), allowMissingColumns=True).withColumn("week_part", part).repartition(
        "snapshot_date", "week_part"
    )
    of_owner = Window.partitionBy("snapshot_date", "week_part", "owner_id")
    record = [F.coalesce(F.max(c).over(of_owner), F.lit(0)).cast("bigint").alias(c) for c in ("owner_closed", "owner_won")]
    return dealt.select(*rows.columns, *record).filter("deal_id IS NOT NULL").select(
        "deal_id", "snapshot_date", "stage", "amount", "owner_id", "weeks_seen", "weeks_in_stage", "pushes", "days_pushed",
        (F.col("amount") - F.coalesce("first_amount", "amount")).cast("decimal(38,2)").alias("amount_change"), "owner_closed", "owner_won",
        F.when(F.col("is_won"), "won").when(~F.col("is_won"), "lost").alias("outcome"),
    )
