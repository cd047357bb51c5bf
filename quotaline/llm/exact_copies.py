"""Groups documents with exactly the same text and names the one to keep.

Texts are grouped by a 128-bit content hash together with their bytes, so two
texts that merely share a hash never fall into one group.  Only built-in
functions run: equal texts of a task are combined before the shuffle, so a text
that a third of all documents share arrives once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaline.llm.batches import quoted


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when their bytes are; a NULL text counts as empty.  Of equal
    texts the row with the smallest or ``largest`` id stays.  NULL ids are never
    chosen before others; if a text has only NULL ids, its rows all stay.  Rows
    that repeat the chosen id with the same text all stay.  Other columns are
    ignored; an empty table gives an empty one.

    Rows find their group again by both digests of their text, which is small to
    shuffle.  That no two groups share both digests is checked, and the job fails
    if any do.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    keyed = docs.select(F.col(quoted(id_col)).alias("doc"), text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    digest = F.unhex(F.sha2("text", 256)).alias("sha")
    texts = keyed.groupBy("hash", "text").agg(F.count("*").alias("n"), best("doc").alias("best"))
    groups = (
        texts.select("hash", digest, "n", "best")
        .groupBy("hash", "sha")
        .agg(F.max("n").alias("n"), F.max("best").alias("best"), F.count("*").alias("texts"))
        .where(F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share both digests")).cast("boolean")).otherwise(F.col("n") > 1))
        .select("hash", "sha", "n", "best")
    )
    single = F.col("n").isNull()
    return (
        keyed.select("doc", "hash", digest)
        .join(groups, ["hash", "sha"], "left")
        .select(
            F.col("doc").alias(id_col),
            F.when(single, F.col("doc")).otherwise(F.col("best")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            (single | F.col("doc").eqNullSafe(F.col("best"))).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )
