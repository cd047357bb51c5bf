"""Layer builds: load the exports into bronze, rebuild silver and gold, run the declared checks.

Every step replaces whole tables, so a re-run, also one started after a stop
part-way through, leaves the same tables with no duplicated rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotaline import config
from quotaline.operators import bookings, cleaning, history, masking, openbook
from quotaline.plans.quality import DATA_TESTS_SQL, DECLARED_TESTS, run_declared_tests
from quotaline.sources import csv_exports, lake
from quotaline.sources.exports import DECLARED_COLUMNS, EXPORT_NAMES, read_export

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def ingest_raw_exports(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", parallelism: int = 4, suffix: str = ""
) -> DataFrame:
    """Store the four exports unchanged as bronze tables and report rows read and written.

    Columns are bound by name; a missing declared column fails before anything is written.
    """
    frames = {n: read_export(spark, data_dir, n, fmt) for n in EXPORT_NAMES}
    stored = lake.replace_tables({n: (df, {}) for n, df in frames.items()}, BRONZE + suffix, parallelism)
    rows = [(name, frames[name].count(), stored[name].count()) for name in EXPORT_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def load_csv_exports(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Store the four exports of ``<data_dir>/<name>.csv`` as typed bronze tables; records read, loaded and rejected.

    A record with a value that does not fit its column is never loaded in part:
    it goes to ``quarantine.<name>_csv`` as it stood, every field a text.  Both
    tables are replaced by each run.  A missing declared column fails before
    anything is written.
    """
    records = {n: csv_exports.read_csv_records(spark, data_dir, n) for n in EXPORT_NAMES}
    seen = {n: Observation() for n in EXPORT_NAMES}
    good = {}
    for n, df in records.items():
        checked = df.select(
            *DECLARED_COLUMNS[n], csv_exports.is_readable(n).alias("readable"), csv_exports.file_of(df).alias("file")
        ).observe(
            seen[n], F.count(F.lit(1)).alias("read"), F.count_if("readable").alias("loaded"),
            F.collect_set(F.when(~F.col("readable"), F.col("file"))).alias("files_with_rejected"),
        )
        good[n] = (csv_exports.typed(checked.where("readable"), n), {})
    lake.replace_tables(good, BRONZE, parallelism)
    counts = {n: seen[n].get for n in EXPORT_NAMES}
    # Only files that hold a rejected record are read again.
    bad = {
        f"{n}_csv": (df.where(csv_exports.file_of(df).isin(counts[n]["files_with_rejected"]) & ~csv_exports.is_readable(n)), {})
        for n, df in records.items()
    }
    rejected = lake.replace_tables(bad, "quarantine", parallelism)
    rows = [(n, counts[n]["read"], counts[n]["loaded"], rejected[f"{n}_csv"].count()) for n in EXPORT_NAMES]
    return spark.createDataFrame(rows, "table_name string, records_read bigint, rows_loaded bigint, rows_rejected bigint")


def build_silver(spark: SparkSession, deal_buckets: int | None = config.DEAL_BUCKETS, parallelism: int = 4,
                 reporting: config.Reporting = config.Reporting(), suffix: str = "") -> dict[str, DataFrame]:
    """Clean the bronze tables into the four silver tables.

    The deal table is stored bucketed on deal_id so the gold joins of weekly
    snapshots to deals do not shuffle it; the snapshot table is partitioned by week.
    """
    def read(name):
        return lake.read_table(spark, BRONZE + suffix, name)

    deals = cleaning.clean_deals(read("deals_meta"), reporting.period)
    snap = cleaning.clean_snapshots(
        read("deals_snapshot"), reporting.latest, reporting.period, reporting.next_period
    )
    return lake.replace_tables(
        {
            "stg_owners": (cleaning.clean_owners(read("owners"), reporting.as_of), {}),
            "stg_deals_meta": (deals, {"bucket_by": ("deal_id", deal_buckets)}),
            "stg_deals_snapshot": (snap, {"partition_by": ["snapshot_date"]}),
            "stg_targets": (cleaning.clean_targets(read("targets")), {}),
        },
        SILVER + suffix,
        parallelism,
    )


def build_gold(spark: SparkSession, parallelism: int = 4,
               reporting: config.Reporting = config.Reporting(), suffix: str = "") -> dict[str, DataFrame]:
    """The eight gold reports, read from the stored silver tables only."""
    owners = lake.read_table(spark, SILVER + suffix, "stg_owners")
    deals = lake.read_table(spark, SILVER + suffix, "stg_deals_meta")
    snap = lake.read_table(spark, SILVER + suffix, "stg_deals_snapshot")
    # Filtering on the partition column reads only the latest week's files.
    book = openbook.open_book_deals(snap, deals, owners, reporting.latest)
    scored = openbook.score_open_book(book, as_of=reporting.as_of, next_period=reporting.next_period)
    per_deal = openbook.open_book_deals(snap, deals, None, reporting.latest)
    reports = {
        "period_bookings": bookings.period_bookings(deals, owners, reporting.period),
        "deal_velocity": history.deal_velocity(history.stage_durations(snap)),
        "funnel_conversion": history.funnel_conversion(history.stage_first_seen(snap)),
        "sales_cycle_by_segment": bookings.sales_cycle_by_segment(deals, owners),
        "open_book_coverage": openbook.open_book_coverage(book),
        "weighted_forecast": openbook.weighted_forecast(scored, reporting.baseline),
        "open_book_by_category": openbook.open_book_by_category(scored),
        "open_book_by_rep": openbook.open_book_by_rep(
            openbook.score_open_book(per_deal, as_of=reporting.as_of, next_period=reporting.next_period), owners),
    }
    return lake.replace_tables({name: (df, {}) for name, df in reports.items()}, GOLD + suffix, parallelism)


def full_refresh(spark: SparkSession, data_dir: str, fmt: str = "parquet", parallelism: int = 4,
                 reporting: config.Reporting = config.Reporting(), suffix: str = "") -> DataFrame:
    """Reload bronze, rebuild silver then gold, run the declared checks; rows stored per table.

    ``reporting`` holds the dates to report on, so another quarter needs no change of code.
    ``suffix`` is added to the names of all databases, so that lakes can stand side by side in one catalog.

    Layers are built in order; the tables inside a layer are written
    ``parallelism`` at a time.  The check results are stored in
    ``audit.data_tests``; failing checks are reported there, never raised.
    """
    ingest_raw_exports(spark, data_dir, fmt, parallelism, suffix)
    silver = build_silver(spark, parallelism=parallelism, reporting=reporting, suffix=suffix)
    gold = build_gold(spark, parallelism, reporting, suffix)
    tables = {(BRONZE, n): lake.read_table(spark, BRONZE + suffix, n) for n in EXPORT_NAMES}
    tables.update({(SILVER, n): df for n, df in silver.items()})
    tables.update({(GOLD, n): df for n, df in gold.items()})
    lake.replace_table(run_declared_tests(tables), "audit" + suffix, "data_tests")
    counts = [(SILVER, n, df.count()) for n, df in silver.items()] + [(GOLD, n, df.count()) for n, df in gold.items()]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def masked_exports(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store a copy of the four exports in the ``masked`` layer that can be shared, and return its owners.

    Names, addresses and ids are invented; equal ones stay equal, in all tables, so
    joins and counts still work.  The same ``secret`` gives the same copy again;
    without one a new secret is drawn and forgotten.  It is not stored with the
    copy, but Spark's query plans contain it: share no event logs of this job.
    """
    secret = secret or secrets.token_hex(32)
    copies = {}
    for name in EXPORT_NAMES:
        df = read_export(spark, data_dir, name)
        copies[name] = df.select(*[masking.masked_column(secret, c) for c in df.columns]), {}
    return lake.replace_tables(copies, "masked")["owners"]


def check_stored_tables(spark: SparkSession, suffix: str = "") -> DataFrame:
    """The declared checks over bronze, silver and gold tables as they are stored now."""
    return run_declared_tests({(layer, n): lake.read_table(spark, layer + suffix, n) for layer, n, *_ in DECLARED_TESTS})


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen declared not-null and unique checks over the stored tables of this source.

    Each source has a lake of its own for them.  One that has not been built yet
    is built first; one that has is checked as it is, faults included.
    """
    suffix = f"_{lake.source_tag(data_dir)}"
    if not all(lake.table_exists(spark, layer + suffix, n) for layer, n, *_ in DECLARED_TESTS):
        full_refresh(spark, data_dir, suffix=suffix)
    return check_stored_tables(spark, suffix)


def clean_up(spark: SparkSession, tables: DataFrame, keep: int = 2, suffix: str = "") -> DataFrame:
    """Remove old versions of ``tables`` (``layer``, ``table_name``); versions before and after, and the rows read then."""
    rows = []
    for t in tables.select("layer", "table_name").collect():
        before, after = lake.remove_old_versions(spark, t.layer + suffix, t.table_name, keep)
        rows.append((t.layer, t.table_name, before, after, lake.read_table(spark, t.layer + suffix, t.table_name).count()))
    return spark.createDataFrame(
        rows, "layer string, table_name string, versions_before bigint, versions_after bigint, row_count bigint"
    )
