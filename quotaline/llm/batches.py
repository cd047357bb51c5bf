"""Columns computed from Arrow batches inside Spark tasks.

The operators that read whole texts do so here: Spark hands each task its
rows in Arrow batches, Python computes new columns for a batch, and the rows
go on without a shuffle.  A lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotaline.sources.lake import ensure_checkpoint_dir


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called so (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def quoted(name: str) -> str:
    """A column name as Spark parses it, dots and backticks included."""
    return "`" + name.replace("`", "``") + "`"


def with_computed(
    df: DataFrame,
    compute: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]],
    fields: Sequence[StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns of ``df`` (all by default) plus ``fields`` computed batch by batch.

    ``compute`` runs once per task and returns the function applied to every
    batch, so caches and models live as long as the task.
    """
    keep = list(df.columns if keep is None else keep)
    given, names = df.columns, keep + [f.name for f in fields]
    # Spark's Arrow functions take plain column names only, so names are set aside meanwhile.
    types = [df.schema[c].dataType for c in keep] + [f.dataType for f in fields]
    schema = StructType([StructField(f"c{n}", kind) for n, kind in enumerate(types)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = compute()
        for batch in batches:
            batch = batch.rename_columns(given)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(columns(batch)), names=schema.names)

    return df.toDF(*(f"c{n}" for n in range(len(given)))).mapInArrow(run, schema).toDF(*names)


def emit_rows(
    df: DataFrame, rows: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]], schema: str | StructType
) -> DataFrame:
    """New rows made from each batch of ``df``; ``rows`` runs once per task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = rows()
        for batch in batches:
            yield from make(batch)

    return df.mapInArrow(run, schema)


def utf8(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``doc`` and ``text``: the id and the UTF-8 bytes of the text (NULL stays NULL)."""
    return df.select(
        F.col(quoted(id_col)).alias("doc"), F.col(quoted(text_col)).cast("string").cast("binary").alias("text")
    )


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so lost executors cost nothing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
