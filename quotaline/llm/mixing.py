"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target amount of words.  Whole copies that every document
of the source is due are certain; for the rest, documents are ranked by their
random odds divided by their inclusion odds and taken in that order until the
target is reached.  The cut in each source's order is found from sums over
narrow ranges of the ranking, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quotaline.llm.batches import fresh_name, quoted, saved

# Ranges of the ranking per source; the sums of all ranges are small, and one range is ordered exactly.
RANGES = 1 << 16
# Up to this many sources, their cuts (about 200 bytes each) go to every task, so that texts are not shuffled.
MOST_BROADCAST_SOURCES = 100_000


def word_count(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most_copies: float) -> DataFrame:
    """``(source, source_size, target)``: ``budget`` times all words shared by weight, at most ``most_copies`` times a source.

    Sources take the ``weights`` in turn, in code-point order with NULL last.
    What a source cannot take is shared again by weight.  That is the same as
    one rate per unit of weight, limited per source, and the rate follows from
    running sums over the sources ordered by how soon they fill up.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_fill = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(W.unboundedPreceding, -1), by_fill.rowsBetween(0, W.unboundedFollowing)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("turn"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights) + 1)
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_copies).alias("most"))
        .withColumn("left", F.sum("source_size").over(W.partitionBy()) * budget - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("rate", F.max(F.col("left") / F.sum("weight").over(after)).over(W.partitionBy()))
        .select("source", "source_size", F.least("most", F.col("rate") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most_copies: float = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, str]:
    """``docs`` with one more column of what the mix takes, and that column's name.

    The column is a struct: ``size`` (words of the row), ``source_size``,
    ``target`` (words due to its source) and ``copies`` (how often the mix
    takes the row).  A source's documents together come within about
    one short document of its target, and no row is taken more than
    ``most_copies`` times (rounded up).  The order is random but depends on
    id and ``seed`` alone, so reruns agree.  Rows with the same id (NULL
    included) in a source are taken together; rows without words are taken
    like others.  An empty table gives an empty one.
    """
    id_, source = F.col(quoted(id_col)), F.col(quoted(source_col))
    # 53 random bits of the id, inside (0, 1).
    random = (F.shiftrightunsigned(F.xxhash64(id_, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sizes = saved(
        docs.select(id_.alias("id"), source.alias("source"), word_count(quoted(text_col)).alias("size"), random.alias("random"))
    )
    due = source_targets(sizes, weights, budget, most_copies)
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    due = due.withColumn("whole", F.floor(share)).withColumn("part", share - F.floor(share))
    due = saved(due.withColumn("wanted", F.col("part") * F.col("source_size")))

    def odds(p: str) -> Column:
        return F.col(p) / (1 - F.col(p))

    named = due.select(F.col("source").alias("s"), "part", "wanted").where("wanted > 0")
    ranked = sizes.join(named, F.col("source").eqNullSafe(F.col("s"))).select(
        "s", "id", "size", "wanted", F.try_divide(odds("random"), odds("part")).alias("rank")
    )
    ranked = ranked.withColumn("range", _range(F.col("rank")))
    ranges = ranked.groupBy("s", "range", "wanted").agg(F.sum("size").alias("words"))
    reached = F.sum("words").over(W.partitionBy("s").orderBy("range"))
    crossing = (
        ranges.withColumn("before", reached - F.col("words"))
        .where(F.col("before") <= F.col("wanted"))
        .groupBy(F.col("s").alias("of"))
        .agg(F.max_by(F.struct("range", "before"), "range").alias("at"))
        .select("of", "at.*")
        .withColumnRenamed("range", "last")
    )
    # Inside the range that crosses the target, documents are taken one by one.
    same = F.col("s").eqNullSafe(F.col("of"))
    order = W.partitionBy("s").orderBy("rank", "id").rangeBetween(W.unboundedPreceding, W.currentRow)
    inside = (
        ranked.join(crossing, same & (F.col("range") == F.col("last")))
        .withColumn("sum", F.col("before") + F.sum("size").over(order))
        .where(F.col("sum") <= F.col("wanted"))
        .groupBy(F.col("s").alias("in"))
        .agg(F.max(F.struct("rank", "id")).alias("cut"), F.max("sum").alias("sum"))
    )
    cuts = saved(
        crossing.join(inside, F.col("of").eqNullSafe(F.col("in")), "left").select(
            "of", "last", "cut", F.coalesce("sum", "before").alias("sum")
        )
    )

    def taken() -> Column:
        return (F.col("range") < F.col("last")) | F.coalesce(F.struct("rank", "id") <= F.col("cut"), F.lit(False))

    # One more document per source may close the gap: the one whose size fits it best.
    gap = F.col("wanted") - F.col("sum")
    miss = F.abs(F.col("size") - gap)
    closing = (
        ranked.join(cuts, same)
        .where(~taken() & (miss < gap))
        .groupBy(F.col("s").alias("with"))
        .agg(F.min(F.struct(miss.alias("miss"), "rank", "id")).alias("best"))
        .select("with", F.struct("best.rank", "best.id").alias("extra"))
    )
    plan = (
        due.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
        .join(closing, F.col("source").eqNullSafe(F.col("with")), "left")
        .select(F.struct("source", "source_size", "target", "whole", "part", "last", "cut", "extra").alias("plan"))
    )
    if due.count() <= MOST_BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    named_plan, mix = fresh_name(docs, "plan"), fresh_name(docs, "mix")
    rows = docs.join(plan.withColumnRenamed("plan", named_plan), source.eqNullSafe(F.col(f"{named_plan}.source")))
    rank = F.try_divide(random / (1 - random), odds(f"{named_plan}.part"))
    place = F.struct(rank.alias("rank"), id_.alias("id"))
    sampled = (
        F.coalesce(_range(rank) < F.col(f"{named_plan}.last"), F.lit(False))
        | F.coalesce(place <= F.col(f"{named_plan}.cut"), F.lit(False))
        | F.coalesce(place == F.col(f"{named_plan}.extra"), F.lit(False))
    )
    chosen = F.struct(
        word_count(quoted(text_col)).alias("size"),
        F.col(f"{named_plan}.source_size"),
        F.col(f"{named_plan}.target"),
        (F.col(f"{named_plan}.whole").cast("int") + sampled.cast("int")).alias("copies"),
    )
    return rows.withColumn(mix, chosen).drop(named_plan), mix


def _range(rank: Column) -> Column:
    """The range a rank falls into; ``rank / (1 + rank)`` keeps the order and lies in (0, 1)."""
    return F.floor(rank / (1 + rank) * RANGES)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    chosen, mix = mix_sources(docs, **options)
    repeated = F.explode(F.array_repeat(F.lit(1), F.col(f"{mix}.copies")))
    return chosen.withColumn(mix, repeated).select(*map(quoted, docs.columns))
