"""Figures that must agree across reports."""

import datetime as dt

from pyspark.sql import functions as F

from quotaline.plans import bookings, pipeline, velocity
from tests import support

SF = "sf0.01"


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_open_book_totals_agree(spark):
    sf = support.data_dir(SF)
    wf = pipeline.weighted_forecast(spark, sf).first()
    cat = pipeline.open_book_by_category(spark, sf)
    assert total(cat, "total_pipeline") == wf.total_pipeline
    assert total(cat, "weighted_pipeline") == wf.total_weighted_pipeline
    assert total(pipeline.open_book_by_rep(spark, sf), "total_pipeline") == wf.total_pipeline
    assert pipeline.open_book_coverage(spark, sf).first().total_pipeline == wf.total_pipeline
    assert total(pipeline.open_book_deal_sizes(spark, sf), "total_pipeline") == wf.total_pipeline


def test_bookings_breakdowns_add_up(spark):
    sf = support.data_dir(SF)
    t = bookings.bookings_total(spark, sf).first()
    for df in (bookings.bookings_by_market(spark, sf), bookings.bookings_by_rep(spark, sf)):
        assert total(df, "deals_won") == t.total_deals_won
        assert total(df, "won_revenue") == t.total_won_revenue


def test_waterfall_bridges_open_amounts(spark):
    sf = support.data_dir(SF)
    start, end = dt.date(2025, 3, 31), dt.date(2025, 6, 9)
    hist = {r.snapshot_date: r.open_amount for r in pipeline.weekly_open_book_history(spark, sf).collect()}
    moves = pipeline.open_book_waterfall(spark, sf, start, end)
    assert moves.count() == 7
    assert hist[start] + total(moves, "amount_change") == hist[end]


def test_runs_and_paths_account_for_every_row(spark):
    sf = support.data_dir(SF)
    runs = velocity.stage_runs(spark, sf)
    from quotaline.plans import inputs
    merged = inputs.merged_snapshots(spark, sf)
    assert total(runs, "weeks") == merged.filter(F.col("stage").isNotNull()).count()
    assert total(velocity.deal_stage_paths(spark, sf), "deals") == runs.select("deal_id").distinct().count()
