"""Deals documents into equal shards while keeping linked documents together.

Balanced label propagation: linked documents start on random shards and move,
round by round, to the shard where most of their neighbours are, as far as its
quota has room.  Documents without links fill the rest, so that all shards end
with the same number of rows.  Everything is joins, aggregates and windows
over bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quotaline.llm.batches import fresh_name, quoted, saved

# Documents that move together, and rows numbered in one window, at most (about).
PIECE = 10_000
# Slices in which moves to a shard are admitted.
SLICES = 256


def _hash_to(n: Column | int, *columns: str | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n) if isinstance(n, int) else n).cast("int")


def propagate_labels(pieces: DataFrame, shards: int, quota: int, rounds: int) -> DataFrame:
    """``(link, piece, n, shard)``: pieces of linked documents on the shards of their neighbours.

    ``pieces`` has ``link``, ``piece`` and ``n`` rows each; pieces of one link
    are neighbours.  A move is admitted in slices, those that gain most first,
    while the shard's rows stay within ``quota``; the others try again.
    """
    placed = saved(pieces.withColumn("shard", _hash_to(shards, "link", "piece")))
    stuck = 0
    for turn in range(rounds):
        load = placed.groupBy("shard").agg(F.sum("n").alias("load"))
        room = (
            placed.sparkSession.range(shards)
            .select(F.col("id").cast("int").alias("to"))
            .join(load, F.col("to") == F.col("shard"), "left")
            .select("to", (F.lit(quota) - F.coalesce("load", F.lit(0))).alias("room"))
        )
        near = placed.groupBy("link", F.col("shard").alias("to")).agg(F.sum("n").alias("near"))
        # The best shard of a link that can take at least something; ties go by hash.
        best = (
            near.join(F.broadcast(room), "to")
            .where("room > 0")
            .groupBy("link")
            .agg(F.max(F.struct("near", F.xxhash64("link", "to").alias("tie"), "to")).alias("best"))
            .select("link", "best.near", "best.to")
        )
        here = near.select("link", F.col("to").alias("shard"), F.col("near").alias("stay"))
        wishes = (
            placed.join(best, "link")
            .where("shard != to")
            .join(here, ["link", "shard"])
            .where("near >= stay")
            .select(
                "link", "piece", "n", "to",
                (_hash_to(SLICES, F.lit(turn), "link", "piece") - F.floor(F.log2("near")) * SLICES).alias("slice"),
            )
        )
        admitted = (
            wishes.groupBy("to", "slice")
            .agg(F.sum("n").alias("n"))
            .withColumn("sum", F.sum("n").over(W.partitionBy("to").orderBy("slice")))
            .join(F.broadcast(room), "to")
            .select("to", "slice", (F.col("sum") <= F.col("room")).alias("moves"))
        )
        answers = wishes.join(F.broadcast(admitted), ["to", "slice"]).select("link", "piece", "to", "moves")
        placed = saved(
            placed.join(answers, ["link", "piece"], "left").select(
                "link", "piece", "n", F.when(F.col("moves"), F.col("to")).otherwise(F.col("shard")).alias("shard"), "moves"
            )
        )
        wished, moved = placed.agg(F.count("moves"), F.count_if("moves")).first()
        placed = placed.drop("moves")
        # A round whose slices were all too large may be followed by a luckier one.
        stuck = 0 if moved else stuck + 1
        if not wished or stuck == 2:
            break
    return placed


def shard_documents(
    docs: DataFrame, link: Column, shards: int = 8, rounds: int = 8, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Row counts of the shards differ by one at most.  Rows with equal ``link``
    are kept on as few shards as the counts allow; NULL links with nothing,
    and a group too large for one shard is spread over several.  Rows go
    through several shuffles, so pass slim ones and join long texts later.
    Columns of ``docs`` called ``shard`` or ``slot`` are replaced.  Repeated
    rows and rows with a NULL id are placed one by one; an empty table gives
    an empty one.
    """
    row, key = fresh_name(docs, "row"), F.col("link")
    rows = docs.select(
        F.struct(*(quoted(c) for c in docs.columns if c.lower() not in ("shard", "slot"))).alias(row),
        F.col(quoted(id_col)).alias("id"),
        link.alias("link"),
    )
    total = docs.count()
    quota = total // shards
    groups = rows.where(key.isNotNull()).groupBy("link").agg(F.count("*").alias("rows")).where("rows > 1")
    pieces = F.ceil(F.col("rows") / max(1, min(PIECE, quota // 4))).cast("int")
    groups = saved(groups.select(key.alias("linked"), pieces.alias("pieces")))
    rows = rows.join(groups, key == F.col("linked"), "left").withColumn("piece", _hash_to(F.col("pieces"), "id"))
    units = rows.where(F.col("linked").isNotNull()).groupBy("link", "piece").agg(F.count("*").alias("n"))
    placed = propagate_labels(units, shards, quota, rounds).select(
        key.alias("of"), F.col("piece").alias("part"), F.col("shard").alias("home")
    )
    # Rows without links wait in line as shard -1.  Every line is numbered bucket by bucket.
    buckets = total // PIECE + 1
    lined = rows.join(placed, (key == F.col("of")) & (F.col("piece") == F.col("part")), "left").select(
        row, "id", "of", "part", F.coalesce("home", F.lit(-1)).alias("home"),
        F.when(F.col("home").isNotNull(), _hash_to(buckets, "of", "part")).otherwise(_hash_to(buckets, "id")).alias("bucket"),
    )
    counts = saved(lined.groupBy("home", "bucket").agg(F.count("*").alias("n")))
    before = F.sum("n").over(W.partitionBy("home").orderBy("bucket")) - F.col("n")
    starts = counts.select(F.col("home").alias("h"), F.col("bucket").alias("b"), before.alias("start"))
    within = F.row_number().over(W.partitionBy("home", "bucket").orderBy("of", "part", "id")) - 1
    numbered = (
        lined.withColumn("number", within)
        .join(starts, (F.col("home") == F.col("h")) & (F.col("bucket") == F.col("b")))
        .select(row, "home", (F.col("number") + F.col("start")).alias("number"))
    )
    sizes = {r.home: r.n for r in counts.groupBy("home").agg(F.sum("n").alias("n")).collect()}
    return _fill(numbered, sizes, [quota + (s < total % shards) for s in range(shards)], row)


def _fill(numbered: DataFrame, sizes: dict[int, int], wanted: list[int], row: str) -> DataFrame:
    """Rows numbered beyond their shard's size join the waiting line, which fills the free slots in order."""
    waiting, free = sizes.get(-1, 0), 0
    queue, gaps = F.when(F.col("home") == -1, F.col("number")), []
    for shard, want in enumerate(wanted):
        have = min(sizes.get(shard, 0), want)
        queue = queue.when((F.col("home") == shard) & (F.col("number") >= want), F.col("number") - want + waiting)
        waiting += sizes.get(shard, 0) - have
        gaps.append((shard, free, have))
        free += want - have
    shard, slot = F.when(F.col("queue").isNull(), F.col("home")), F.when(F.col("queue").isNull(), F.col("number"))
    for number, start, have in reversed(gaps):
        shard = shard.when(F.col("queue") >= start, F.lit(number))
        slot = slot.when(F.col("queue") >= start, F.col("queue") - start + have)
    return numbered.withColumn("queue", queue).select(
        f"{row}.*", shard.cast("int").alias("shard"), slot.cast("long").alias("slot")
    )
