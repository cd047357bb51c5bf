"""Shared pieces of the snapshot streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotaline.sources import lake
from quotaline.sources.exports import DECLARED_COLUMNS, export_path

SNAPSHOT_SCHEMA = (
    "deal_id bigint, snapshot_date date, stage string, forecast_category string, amount decimal(18,2), "
    "close_date date, owner_id bigint, loaded_at timestamp"
)


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The snapshot feed read as a file stream.

    ``source`` is a folder of Parquet files or a single Parquet file; new
    files dropped into the folder are picked up by later triggers.
    """
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet"):
        parent = source.rsplit("/", 1)[0]
        stream = reader.option("basePath", parent).parquet(source + "*")
    else:
        stream = reader.parquet(source)
    return stream.select(*DECLARED_COLUMNS["deals_snapshot"])


def snapshot_source(data_dir: str) -> str:
    return export_path(data_dir, "deals_snapshot")


def ensure_sink(spark: SparkSession, layer: str, name: str, schema: StructType) -> str:
    """Create the sink table of a stream when absent and return the stream's id.

    The id is the version of the sink table, and the checkpoint folder is
    named with it, so both always belong together: a restarted application
    goes on where the last one stopped, and a new sink starts a new checkpoint
    instead of resuming one whose output is gone.
    """
    if not lake.table_exists(spark, layer, name):
        empty = spark.createDataFrame([], StructType(schema.fields + [StructField("batch_id", LongType())]))
        lake.replace_table(empty, layer, name, partition_by=["batch_id"])
    return lake.table_version(spark, layer, name)


def stream_checkpoint(spark: SparkSession, job: str, source: str, stream_id: str) -> str:
    return f"{lake.checkpoint_root(spark)}/{job}_{lake.source_tag(source)}/{stream_id}"


def write_batch_partition(batch: DataFrame, batch_id: int, layer: str, name: str) -> None:
    """Store one micro-batch's rows as partition ``batch_id`` of ``layer.name``, replacing a replay."""
    spark = batch.sparkSession
    full = lake.table_name(layer, name)
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    lake.overwrite_partitions(out, full)


def run_until_caught_up(query) -> None:
    """Wait for an available-now stream to process everything present, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
