"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables and whole
texts.  Results are small per row: ids, counts, scores and digests of the
texts that the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline.llm import (
    conversation_repair, decontamination, embedding_links, exact_copies, line_dedup, mixing, personal_data, phrase_dedup,
    quality, ranked_search, sharding, simhash, toxicity,
)
from quotaline.llm.learning import labelled_texts

# Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
# Labelled documents that a model learns from, at most, of labels 0 and 1.
TOXICITY_SAMPLE, QUALITY_SAMPLE = (2400, 1200), (4000, 4000)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids, by their CRC-32."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Trained on the labelled documents that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return toxicity.train_toxicity(*labelled_texts(docs, labels, "toxic", TOXICITY_SAMPLE, where=~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic and the decision."""
    scored, name = toxicity.with_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir), keep=["doc_id"]
    )
    return _decided(scored, name, TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the probability that it is of good quality and the decision."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    sample = labelled_texts(docs, labels, "quality", QUALITY_SAMPLE, where=~held_out("doc_id"))
    scored, name = quality.with_quality(docs, quality.train_quality(*sample), keep=["doc_id"])
    return _decided(scored, name, GOOD_FROM)


def _decided(scored: DataFrame, name: str, threshold: float) -> DataFrame:
    score = F.col(name)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data found: counts by kind, a digest of what patterns find, and all spans."""
    marked, name = personal_data.find_personal_data(read(spark, data_dir, "documents"), keep=["doc_id"])
    sure = F.filter(name, lambda s: s["by_pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return marked.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(joined(sure), 256).alias("base_sha256"), joined(name).alias("spans")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, how many others of its label are nearly the same, and the group it belongs to."""
    links = embedding_links.linked_embeddings(read(spark, data_dir, "embeddings"), threshold=0.93)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shard_assignment(documents: DataFrame) -> DataFrame:
    """The shard and slot of every document, equal texts together, row counts at most one apart."""
    text = F.col("text").cast("binary")
    slim = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )
    same_text = F.when(F.col("text_hash").isNotNull(), F.struct("text_hash", "text_crc32", "size"))
    return sharding.shard_documents(slim, same_text, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``shard_assignment`` of the document table."""
    return shard_assignment(read(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: lines before and dropped, digest of the rest."""
    kept = line_dedup.remove_shared_lines(read(spark, data_dir, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash of three-word shingles and its group at three differing bits or fewer."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that benchmark passages of 13 words cover, and whether that is 5% or more."""
    marked, shared = decontamination.mark_test_passages(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window=13, keep=["doc_id"]
    )
    items = F.array_join(F.array_sort(F.transform(f"{shared}.items", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id",
        F.col(f"{shared}.n_words").alias("n_words"),
        decontamination.covered_words(shared).alias("n_hit"),
        F.size(f"{shared}.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontamination.is_contaminated(shared, 0.05).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words the mix takes when sources weigh 3, 1, 2 and share 150% of all words."""
    chosen, mix = mixing.mix_sources(read(spark, data_dir, "documents"), weights=(3, 1, 2), budget=1.5, most_copies=2)
    return chosen.select(
        "doc_id", f"{mix}.size", f"{mix}.source_size", f"{mix}.target",
        (F.col(f"{mix}.size") * F.col(f"{mix}.copies")).alias("taken"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier one has: words before and removed, digest."""
    kept = phrase_dedup.without_repeated_passages(read(spark, data_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many have exactly its text and which of them stays: the one with the largest id."""
    return exact_copies.exact_copies(read(spark, data_dir, "documents"), keep="largest")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=50)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` its faults, the edits that repair it and a digest of the repaired turns."""
    return conversation_repair.repair_digests(turns, conversation_repair.plan_repairs(turns))
