"""Incremental loads and streams: arrival order, batching, restarts and replays do not change results."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quotaline.operators import merge
from quotaline.sources import lake
from quotaline.sources.exports import read_export
from quotaline.streaming import incremental, latest_state, stall_alarms, weekly_book
from tests import support


@pytest.fixture(scope="module")
def odd_snapshots(spark):
    return read_export(spark, support.data_dir("odd"), "deals_snapshot")


def _arrival_folder(spark, snaps, pieces=4):
    """Write the snapshot rows as ``pieces`` files in load order, as a feed would deliver them."""
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    cuts = snaps.approxQuantile("loaded_at_s", [i / pieces for i in range(1, pieces)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(pieces):
        lo, hi = bounds[i], bounds[i + 1]
        part = snaps
        if lo is not None:
            part = part.filter(F.col("loaded_at_s") > lo)
        if hi is not None:
            part = part.filter(F.col("loaded_at_s") <= hi)
        part.drop("loaded_at_s").coalesce(1).write.parquet(os.path.join(folder, f"piece={i:02d}"))
    return folder


def _same_rows(got, expected):
    assert support.norm_rows(got.collect()) == support.norm_rows(expected.collect())


def test_incremental_load_takes_rows_in_any_order_of_arrival(spark, odd_snapshots):
    # Pieces by deal, so later runs bring rows with equal and older loaded_at.
    piece = F.pmod(F.xxhash64("deal_id"), F.lit(3))
    runs = [odd_snapshots.filter(piece != 0), odd_snapshots.filter(piece == 0), odd_snapshots, odd_snapshots]
    for r in runs:
        stored = incremental.load_increment(r, "test_incremental", most_runs=1)
    _same_rows(stored, merge.merge_snapshots(odd_snapshots))
    assert stored.groupBy("deal_id", "snapshot_date").count().filter("count > 1").count() == 0
    _same_rows(
        incremental.quarantined_snapshots(spark, "test_incremental"), merge.snapshot_quarantine(odd_snapshots).distinct()
    )


def test_incremental_load_reads_only_what_is_new(spark, odd_snapshots):
    tag = "test_only_new"
    late = odd_snapshots.filter("loaded_at >= '2025-06-01'")
    incremental.load_increment(odd_snapshots.filter("loaded_at < '2025-06-01'"), tag)
    incremental.load_increment(odd_snapshots, tag)
    incremental.load_increment(odd_snapshots, tag)
    runs = spark.table(f"silver.{incremental._names(tag)['deltas']}").groupBy("load_run").count().orderBy("count").collect()
    assert len(runs) == 2 and runs[0]["count"] == merge.merge_snapshots(late).count()


def test_incremental_run_cut_short_then_repeated(spark, odd_snapshots, monkeypatch):
    tag = "test_cut_short"
    first = odd_snapshots.filter("loaded_at <= '2025-01-01'")
    incremental.load_increment(first, tag)
    store = incremental._store_run

    def stop(df, name, run):
        if "deltas" in name:
            raise RuntimeError("stopped")
        store(df, name, run)

    monkeypatch.setattr(incremental, "_store_run", stop)
    with pytest.raises(RuntimeError):
        incremental.load_increment(odd_snapshots, tag)
    monkeypatch.setattr(incremental, "_store_run", store)
    _same_rows(incremental.load_increment(odd_snapshots, tag), merge.merge_snapshots(odd_snapshots))


@pytest.fixture(scope="module")
def feed(spark, odd_snapshots):
    with_s = odd_snapshots.withColumn("loaded_at_s", F.unix_micros("loaded_at").cast("double"))
    return _arrival_folder(spark, with_s)


def test_latest_state_stream_in_batches_and_restart(spark, feed):
    sql = latest_state.LATEST_DEAL_STATE_STREAM_SQL
    expected = support.duck(support.data_dir("odd")).sql(sql).fetchall()
    got = latest_state.run_latest_state(spark, feed, max_files_per_trigger=1)
    assert support.norm_rows(got.collect()) == support.norm_rows(expected)
    again = latest_state.run_latest_state(spark, feed, max_files_per_trigger=1)
    assert support.norm_rows(again.collect()) == support.norm_rows(expected)


def test_weekly_book_stream_in_batches_and_restart(spark, feed):
    expected = support.duck(support.data_dir("odd")).sql(weekly_book.WEEKLY_BOOK_STREAM_SQL).fetchall()
    got = weekly_book.run_weekly_book(spark, feed, max_files_per_trigger=1)
    assert support.norm_rows(got.collect()) == support.norm_rows(expected)
    again = weekly_book.run_weekly_book(spark, feed, max_files_per_trigger=2)
    assert support.norm_rows(again.collect()) == support.norm_rows(expected)
    late = got.agg(F.sum("late_rows")).first()[0]
    assert late > 0
    assert spark.table(weekly_book.late_rows_table(feed)).count() == late


def test_weekly_book_keeps_no_state_between_batches(spark, feed):
    weekly_book.run_weekly_book(spark, feed)
    root = lake.checkpoint_root(spark).removeprefix("file:")
    (checkpoint,) = glob.glob(f"{root}/weekly_book_14_{lake.source_tag(feed)}/*")
    assert os.path.isdir(f"{checkpoint}/offsets") and not os.path.exists(f"{checkpoint}/state")


def test_stall_alarms_are_raised_once_and_withdrawn(spark, odd_snapshots):
    """Weeks arrive in mixed order, so stays grow, join and split; a restart in between changes nothing."""
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    expected = support.duck(support.data_dir("odd")).sql(stall_alarms.STALL_ALARMS_STREAM_SQL).fetchall()
    for part in range(3):
        piece = odd_snapshots.filter(F.pmod(F.xxhash64("snapshot_date", "amount"), F.lit(3)) == part)
        piece.coalesce(1).write.parquet(os.path.join(folder, f"piece={part}"))
        got = stall_alarms.run_stall_alarms(spark, folder)
    assert support.norm_rows(got.collect()) == support.norm_rows(expected)
    events = spark.table(f"silver.{stall_alarms.events_table(folder)}")
    before = events.count()
    assert events.filter("NOT raised").count() > 0
    assert support.norm_rows(stall_alarms.run_stall_alarms(spark, folder).collect()) == support.norm_rows(expected)
    assert spark.table(f"silver.{stall_alarms.events_table(folder)}").count() == before
