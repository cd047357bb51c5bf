"""Stored tables survive failed writes and sessions that have forgotten them."""

import pytest
from pyspark.sql import functions as F

from quotaline.plans import staging
from quotaline.sources import lake
from quotaline.streaming import incremental, latest_state, weekly_book
from tests import support


def forget(spark, database):
    """What a new application with the built-in catalog starts from: the files, but no table."""
    for table in spark.catalog.listTables(database):
        spark.sql(f"DROP TABLE {database}.{table.name}")


def test_failed_write_keeps_the_old_table(spark):
    lake.replace_table(spark.range(5), "silver", "kept")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("planted"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="planted"):
        lake.replace_table(broken, "silver", "kept")
    assert lake.read_table(spark, "silver", "kept").count() == 5
    forget(spark, "silver")
    assert lake.read_table(spark, "silver", "kept").count() == 5
    assert lake.replace_table(spark.range(3), "silver", "kept").count() == 3


def test_jobs_run_again_in_a_new_application(spark):
    data = support.data_dir("sf0.001")
    jobs = [
        staging.stg_deals_meta, staging.deals_upsert, incremental.snapshot_incremental_load,
        latest_state.latest_deal_state_stream, weekly_book.weekly_book_stream,
    ]
    before = [support.norm_rows(job(spark, data).collect()) for job in jobs]
    forget(spark, "silver")
    assert [support.norm_rows(job(spark, data).collect()) for job in jobs] == before


def test_old_versions_go_and_those_in_use_stay(spark):
    for n in (1, 2, 3, 4):
        lake.replace_table(spark.range(n), "silver", "aged")
    with lake.reading(spark, "silver", "aged") as four:
        broken = spark.range(9).select(F.raise_error(F.lit("planted")).cast("long").alias("id"))
        with pytest.raises(Exception, match="planted"):
            lake.replace_table(broken, "silver", "aged")
        for n in (5, 6, 7):
            lake.replace_table(spark.range(n), "silver", "aged")
        assert lake.remove_old_versions(spark, "silver", "aged", keep=2) == (7, 3)
        assert four.count() == 4
    assert lake.remove_old_versions(spark, "silver", "aged", keep=2) == (3, 2)
    assert lake.remove_old_versions(spark, "silver", "aged", keep=2) == (2, 2)
    assert lake.removable_versions(spark, "silver", "aged", keep=2) == []
    assert lake.read_table(spark, "silver", "aged").count() == 7
    assert lake.remove_old_versions(spark, "silver", "aged", keep=0) == (2, 1)
    assert lake.read_table(spark, "silver", "aged").count() == 7


def test_versions_of_earlier_runs_are_only_listed(spark, monkeypatch):
    for n in (1, 2, 3):
        lake.replace_table(spark.range(n), "silver", "inherited")
    monkeypatch.setattr(lake, "_written", set())
    assert lake.remove_old_versions(spark, "silver", "inherited", keep=1) == (3, 3)
    assert lake.removable_versions(spark, "silver", "inherited", keep=1) == lake.table_versions(spark, "silver", "inherited")[:2]
