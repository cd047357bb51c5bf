"""New owners for open deals whose rep has left or is unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotaline.functions.stages import strip_ws

# Rows of a segment are numbered in this many independent parts.  The number decides who gets
# which deal, so it is fixed: a plan must not change with the cluster.
PARTS = 512


def number_within(df: DataFrame, group: str, unique: str) -> DataFrame:
    """Add ``position``, gapless from 0 within each ``group``, and ``group_rows``, its number of rows.

    Rows are numbered within hashed parts of a group and moved up by the sizes
    of the parts before, so no task sees a whole group.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(unique), F.lit(PARTS)))
    sizes = parted.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    parts = Window.partitionBy(group)
    before = parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(parts).alias("group_rows"),
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(unique)) - 1
    return (
        parted.withColumn("_place", place)
        .join(offsets, [group, "_part"])
        .withColumn("position", F.col("_before") + F.col("_place"))
        .drop("_part", "_place", "_before")
    )


def reassign_orphaned_deals(orphaned: DataFrame, current: DataFrame, owners_now: DataFrame) -> DataFrame:
    """Deal every orphaned deal to an active rep of its segment, in turn, so loads differ by at most one.

    Segments match after trimming and ignoring case.  A deal without a segment,
    or whose segment has no active rep, keeps a NULL new owner.
    """
    def same_segment(column):
        return F.lower(strip_ws(F.col(column)))

    reps = owners_now.filter(F.col("is_active") & (F.col("role") != "Queue") & F.col("segment").isNotNull())
    seats = number_within(
        reps.select(F.col("owner_id").alias("new_owner_id"), same_segment("segment").alias("_segment")),
        "_segment", "new_owner_id",
    )
    team = seats.groupBy("_segment").agg(F.count("*").alias("_reps"))
    deals = orphaned.select("deal_id", "amount", F.col("owner_id").alias("old_owner_id")).join(
        current.select("deal_id", F.col("account_size").alias("segment")), "deal_id", "left"
    ).withColumn("_segment", same_segment("segment"))
    served = number_within(deals.join(team, "_segment"), "_segment", "deal_id")
    turns = served.select("deal_id", "_segment", (F.col("position") % F.col("_reps")).alias("position"))
    plan = turns.join(seats.select("_segment", "position", "new_owner_id"), ["_segment", "position"])
    return deals.join(plan.select("deal_id", "new_owner_id"), "deal_id", "left").select(
        "deal_id", "amount", "old_owner_id", "segment", "new_owner_id"
    )
