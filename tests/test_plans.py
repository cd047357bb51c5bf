"""Physical plans: built-in expressions only, no Cartesian products, filters reach the scan."""

import pytest

from quotaline.operators import openbook
from quotaline.plans import bookings, markets, pipeline, velocity
from tests import support


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    pipeline.open_book_by_category, pipeline.weighted_forecast, bookings.bookings_by_rep, velocity.stage_transitions,
    velocity.funnel_conversion, pipeline.top_open_deals_per_rep, bookings.win_rate_cube,
])
def test_no_python_udf_or_cartesian(spark, fn):
    p = plan(fn(spark, support.data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_latest_week_filter_reaches_scan(spark):
    p = plan(pipeline.open_book_deals(spark, support.data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(deal_id), IsNotNull(snapshot_date), EqualTo(snapshot_date,2025-06-09)" in p


def test_top_k_limits_before_shuffle(spark):
    p = plan(pipeline.top_open_deals_per_rep(spark, support.data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


def test_stored_layers_prune_weeks_and_keep_deals_in_place(spark):
    from quotaline import config
    from quotaline.operators import openbook
    from quotaline.plans import refresh
    from quotaline.sources import lake

    refresh.ingest_raw_exports(spark, support.data_dir("sf0.001"))
    refresh.build_silver(spark)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        book = openbook.open_book_deals(
            lake.read_table(spark, "silver", "stg_deals_snapshot"),
            lake.read_table(spark, "silver", "stg_deals_meta"),
            lake.read_table(spark, "silver", "stg_owners"),
            latest=config.LATEST,
        )
        p = plan(book)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "PartitionFilters: [isnotnull(snapshot_date" in p and "(snapshot_date#" in p
    assert "Bucketed: true" in p
    assert p.count("Exchange hashpartitioning(deal_id") == 1


def test_snapshots_are_dealt_out_by_deal_once(spark):
    p = plan(velocity.stage_runs(spark, support.data_dir("sf0.001")))
    assert p.count("Exchange hashpartitioning(deal_id") == p.count("Exchange ") == 1


def test_reports_do_not_read_record_types(spark):
    assert "record_type" not in plan(bookings.win_rate_cube(spark, support.data_dir("sf0.001")))


def test_warning_patterns_do_not_read_the_snapshots_per_length(spark):
    """Once for the signs, once for the outcomes and once for their usual share."""
    p = plan(markets.loss_warning_patterns(spark, support.data_dir("sf0.001")))
    assert p.count("FileScan parquet") <= 3


def test_deals_are_never_broadcast_to_the_open_book(spark):
    """Only their ids are read here, so the file size says little about the number of rows."""
    p = plan(pipeline.open_book_deals(spark, support.data_dir("sf0.001")).select("deal_id", "amount"))
    assert "SortMergeJoin [deal_id" in p


def test_forecast_summary_does_not_broadcast_the_deals(spark):
    book = pipeline.open_book_deals(spark, support.data_dir("sf0.001"))
    assert "SortMergeJoin [deal_id" in plan(openbook.weighted_forecast(openbook.score_open_book(book)))


def test_forecast_summary_keeps_no_sums_per_deal(spark):
    book = pipeline.open_book_deals(spark, support.data_dir("sf0.001"))
    assert "Aggregate(keys=[deal_id" not in plan(openbook.weighted_forecast(openbook.score_open_book(book)))


def test_deal_weeks_are_dealt_out_once_for_owner_records_and_files(spark):
    from quotaline.operators import deal_weeks
    from quotaline.plans import inputs

    p = plan(deal_weeks.deal_week_features(inputs.merged_snapshots(spark, support.data_dir("sf0.001"))))
    exchanges = [line for line in p.splitlines() if "Exchange " in line]
    assert "hashpartitioning(snapshot_date" in exchanges[0] and "week_part" in exchanges[0] and "owner_id" not in exchanges[0]
    assert sum("hashpartitioning(snapshot_date" in line for line in exchanges) == 1 and "Join" not in p
