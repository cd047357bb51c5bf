"""The four raw CRM exports and how to read them.

Columns are always selected by name, never by position, so a reordered export
still binds correctly; a missing declared column fails the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each export, in export order.
DECLARED_COLUMNS = {
    "owners": [
        "owner_id", "name", "email", "role", "manager", "segment", "role_start_date", "role_end_date",
    ],
    "deals_meta": [
        "deal_id", "owner_id", "created_date", "close_date", "deal_stage", "forecast_category",
        "deal_amount", "account_industry", "account_region", "account_size", "deal_source",
        "record_type", "deal_type", "deal_order_type", "exported_at",
    ],
    "deals_snapshot": [
        "deal_id", "snapshot_date", "stage", "forecast_category", "amount", "close_date", "owner_id",
        "loaded_at",
    ],
    "targets": ["quarter", "owner_id", "segment", "target_amount"],
}
EXPORT_NAMES = tuple(DECLARED_COLUMNS)


class MissingColumnError(ValueError):
    """An export lacks a declared column."""


def export_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{'csv' if fmt == 'csv' else fmt}"


def select_declared(df: DataFrame, name: str) -> DataFrame:
    """Keep the declared columns of export ``name``, bound by name."""
    wanted = DECLARED_COLUMNS[name]
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnError(f"export {name!r} lacks declared column(s) {missing}")
    return df.select(*wanted)


def read_export(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one export from ``data_dir``.

    Parquet keeps its stored types.  CSV is read with its header and no schema
    inference, so every field stays a string and empty fields arrive as NULL.
    """
    path = export_path(data_dir, name, fmt)
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return select_declared(df, name)


@dataclass(frozen=True)
class Exports:
    owners: DataFrame
    deals_meta: DataFrame
    deals_snapshot: DataFrame
    targets: DataFrame


def load_exports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Exports:
    return Exports(*(read_export(spark, data_dir, n, fmt) for n in EXPORT_NAMES))
