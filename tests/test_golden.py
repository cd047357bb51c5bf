"""Known answers on the hand-built exports, and edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotaline.operators import openbook
from quotaline.plans import bookings, inputs, pipeline, staging, velocity
from quotaline.sources.exports import MissingColumnError, read_export
from tests import fixtures
from tests.support import norm_rows


@pytest.fixture(scope="module")
def golden(spark):
    return fixtures.write_exports(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_owner_tenure_and_active_flag(spark, golden):
    got = {r.owner_id: (r.is_active, r.tenure_days) for r in staging.stg_owners(spark, golden).collect()}
    assert got == {1: (True, 525), 2: (False, 485)}


def test_bookings_by_rep_market_and_total(spark, golden):
    assert norm_rows(bookings.bookings_by_rep(spark, golden).collect()) == norm_rows([
        (1, "Rep One", "SMB", True, 1, 1, 1000, 501, 26.0),
        (2, "Rep Two", "Enterprise", False, 0, 0, 0, 0, 14.0),
    ])
    assert norm_rows(bookings.bookings_by_market(spark, golden).collect()) == norm_rows([
        ("Tech", "EMEA", 1, 1, 1000, 501), ("Unknown", "LATAM", 0, 0, 0, 0),
    ])
    assert norm_rows(bookings.bookings_total(spark, golden).collect()) == norm_rows([(1, 1, 1000, 501, 2506)])


def test_period_bookings_keeps_open_deals(spark, golden):
    ids = sorted(r.deal_id for r in bookings.period_bookings(spark, golden).collect())
    assert ids == [1, 2, 4]


def test_target_attainment(spark, golden):
    got = rows(bookings.target_attainment(spark, golden, target=Decimal("1250")))
    assert norm_rows(got) == norm_rows([(1000, 1250, 250, 20.0)])


def test_deal_velocity_and_funnel(spark, golden):
    assert rows(velocity.deal_velocity(spark, golden)) == [
        ("Prospecting", 5, 1.4, 2, 1, 7), ("Negotiation", 2, 1.0, 1, 1, 3),
        ("Proposal", 2, 1.0, 1, 1, 2), ("Qualification", 3, 1.0, 1, 1, 3),
    ]
    assert rows(velocity.funnel_conversion(spark, golden)) == [
        ("Prospecting", "Qualification", 5, 3, 60.0, 40.0),
        ("Qualification", "Proposal", 3, 2, 66.7, 100 - 66.7),
        ("Proposal", "Negotiation", 2, 2, 100.0, 0.0),
        ("Negotiation", "Closed Won", 2, 1, 50.0, 50.0),
    ]
    assert velocity.stage_durations(spark, golden).count() == 16
    assert velocity.stage_first_seen(spark, golden).count() == 15


def test_sales_cycle_leaves_out_same_day_closes(spark, golden):
    assert norm_rows(bookings.sales_cycle_by_segment(spark, golden).collect()) == norm_rows([
        ("SMB", "New", 2, 1, 1, 26.0, 21, 30, 30.0, 21.0, 751, 50.0)
    ])
    assert norm_rows(bookings.sales_cycle_by_market(spark, golden).collect()) == norm_rows([
        ("Tech", "EMEA", 2, 1, 1, 26.0, 751, 50.0)
    ])


def test_scored_open_book(spark, golden):
    got = {r.deal_id: (r.weighted_amount, r.days_to_close, r.close_date_risk)
           for r in pipeline.open_book_scored(spark, golden).collect()}
    assert got == {
        4: (Decimal(905), -86, "Overdue"), 5: (Decimal(51), 0, "Closing Soon"), 6: (Decimal(60), 31, "On Track"),
        7: (Decimal(5), 91, "Future"), 8: (None, None, "Future"),
    }


def test_weighted_forecast_summary(spark, golden):
    s = inputs.silver(spark, golden)
    scored = openbook.score_open_book(openbook.open_book_deals(s.snap, s.deals, s.owners))
    got = rows(openbook.weighted_forecast(scored, baseline=Decimal(1000)))
    assert norm_rows(got) == norm_rows([
        (5, 1451, 1021, 1005, 101, 300, 905, 51, 60, 1106, 1021, 1, 1, 1, 101, 51, 1.5)
    ])
    zero = rows(openbook.weighted_forecast(scored, baseline=Decimal(0)))
    assert zero[0][-1] is None


def test_open_book_summaries(spark, golden):
    assert norm_rows(pipeline.open_book_by_category(spark, golden).collect()) == norm_rows([
        ("Commit", 1, 1005, 905, 1005), ("Best Case", 1, 101, 51, 101),
        ("Pipeline", 2, 300, 60, 300), ("Omitted", 1, 45, 5, 45),
    ])
    assert [r.forecast_category for r in pipeline.open_book_by_category(spark, golden).collect()] == [
        "Commit", "Best Case", "Pipeline", "Omitted"]
    assert norm_rows(pipeline.open_book_coverage(spark, golden).collect()) == norm_rows([(5, 1451, 1005, 101, 300, 1106)])
    assert norm_rows(pipeline.open_book_by_stage(spark, golden).collect()) == norm_rows([
        ("Negotiation", 1, 1005), ("Prospecting", 2, 300), ("Proposal", 1, 101), ("Qualification", 1, 45)])
    assert norm_rows(pipeline.rep_commit_summary(spark, golden).collect()) == norm_rows([
        (1, "Rep One", "SMB", True, 3, 146, 0, 0, 1, 101), (2, "Rep Two", "Enterprise", False, 1, 1005, 1, 1005, 0, 0),
        (9, None, None, None, 1, 300, 0, 0, 0, 0)])
    by_rep = pipeline.open_book_by_rep(spark, golden).collect()
    assert len(by_rep) == 5
    assert [(r.total_deals, r.total_pipeline) for r in by_rep if r.owner_id == 1 and r.forecast_category == "Pipeline"] == [(1, None)]


def test_risk_band_boundaries(spark):
    days = [-1, 0, 30, 31, 90, 91]
    as_of = dt.date(2025, 6, 9)
    df = spark.createDataFrame([(as_of + dt.timedelta(days=d),) for d in days], "close_date date")
    got = [r[0] for r in df.select(openbook.risk_label(F.datediff("close_date", F.lit(as_of)))).collect()]
    assert got == ["Overdue", "Closing Soon", "Closing Soon", "On Track", "On Track", "Future"]


def test_empty_latest_week_gives_one_row_of_zero_counts(spark, golden):
    s = inputs.silver(spark, golden)
    book = openbook.open_book_deals(s.snap, s.deals, s.owners, latest=dt.date(2030, 1, 7))
    got = rows(openbook.weighted_forecast(openbook.score_open_book(book)))
    assert len(got) == 1
    assert got[0][0] == 0 and got[0][1] is None and got[0][11:14] == (0, 0, 0)
    assert rows(openbook.open_book_by_category(openbook.score_open_book(book))) == []


@pytest.mark.parametrize("label", ["2025", "2025 Qx", "Q1 2025", "2025 Q5", "2025  Q1"])
def test_malformed_quarter_fails(spark, label):
    folder = fixtures.write_exports(spark, targets=[(label, 1, "SMB", Decimal("1"))])
    with pytest.raises(PySparkException):
        staging.stg_targets(spark, folder).collect()


def test_quarter_parsing(spark, golden):
    got = rows(staging.stg_targets(spark, golden).select("fiscal_year", "fiscal_quarter", "is_unrealistic_target"))
    assert sorted(got) == [(2025, 1, False), (2025, 2, True)]


def test_missing_declared_column_fails(spark, golden):
    folder = fixtures.write_exports(spark)
    owners = spark.read.parquet(f"{folder}/owners.parquet").drop("segment")
    owners.write.mode("overwrite").parquet(f"{folder}/owners.parquet.tmp")
    spark.read.parquet(f"{folder}/owners.parquet.tmp").write.mode("overwrite").parquet(f"{folder}/owners.parquet")
    with pytest.raises(MissingColumnError):
        read_export(spark, folder, "owners")


def test_columns_bind_by_name_not_position(spark, golden):
    folder = fixtures.write_exports(spark)
    shuffled = spark.read.parquet(f"{folder}/targets.parquet").select("target_amount", "segment", "owner_id", "quarter")
    shuffled.write.mode("overwrite").parquet(f"{folder}/targets.parquet.tmp")
    spark.read.parquet(f"{folder}/targets.parquet.tmp").write.mode("overwrite").parquet(f"{folder}/targets.parquet")
    assert read_export(spark, folder, "targets").columns == ["quarter", "owner_id", "segment", "target_amount"]
    assert sorted(rows(staging.stg_targets(spark, folder).select("owner_id", "fiscal_quarter"))) == [(1, 1), (1, 2)]


def test_repeated_deal_rows_count_once_but_sum_twice(spark):
    deals = fixtures.DEALS + [fixtures.DEALS[4]]  # deal 5 exported twice
    folder = fixtures.write_exports(spark, deals=deals)
    cov = pipeline.open_book_coverage(spark, folder).first()
    assert cov.total_open_deals == 5 and cov.total_pipeline == Decimal(1552)
    from quotaline.plans import quality
    unique = {r.table_name: r.failures for r in quality.check_unique(spark, folder).collect()}
    assert unique["deals_meta"] == 1


def test_funnel_without_proposal_keeps_only_unbroken_pairs(spark):
    snaps = [r for r in fixtures.SNAPSHOTS if r[2] != "Proposal"]
    folder = fixtures.write_exports(spark, snapshots=snaps)
    pairs = [(r.from_stage, r.to_stage) for r in velocity.funnel_conversion(spark, folder).collect()]
    assert pairs == [("Prospecting", "Qualification"), ("Negotiation", "Closed Won")]


def test_conversion_above_one_hundred_percent(spark):
    d = dt.date(2025, 6, 9)
    extra = [fixtures._snap(20 + i, 1, d, "Proposal", "Best Case", "10", d) for i in range(3)]
    folder = fixtures.write_exports(spark, snapshots=fixtures.SNAPSHOTS + extra)
    row = [r for r in velocity.funnel_conversion(spark, folder).collect() if r.from_stage == "Qualification"][0]
    assert (row.deals_in, row.deals_out, row.conversion_rate_pct, row.drop_off_rate_pct) == (3, 5, 166.7, 100 - 166.7)


def test_weeks_after_latest_are_history_not_open_book(spark):
    later = fixtures._snap(5, 1, dt.date(2025, 6, 16), "Negotiation", "Commit", "101", dt.date(2025, 6, 9))
    folder = fixtures.write_exports(spark, snapshots=fixtures.SNAPSHOTS + [later])
    assert pipeline.open_book_coverage(spark, folder).first().total_open_deals == 5
    assert velocity.stage_durations(spark, folder).count() == 17
    assert velocity.stage_first_seen(spark, folder).count() == 16


def test_future_role_end_means_inactive(spark):
    owners = [(3, "Rep Three", None, "Account Executive", None, "SMB", dt.date(2025, 1, 1), dt.date(2026, 1, 1))]
    folder = fixtures.write_exports(spark, owners=fixtures.OWNERS + owners)
    row = [r for r in staging.stg_owners(spark, folder).collect() if r.owner_id == 3][0]
    assert row.is_active is False and row.tenure_days == 365


def test_latest_none_means_newest_week_in_table(spark):
    later = fixtures._snap(5, 1, dt.date(2025, 6, 16), "Negotiation", "Commit", "101", dt.date(2025, 6, 9))
    folder = fixtures.write_exports(spark, snapshots=fixtures.SNAPSHOTS + [later])
    s = inputs.silver(spark, folder)
    newest = openbook.open_book_deals(s.snap, s.deals, s.owners, latest=None)
    assert [(r.deal_id, r.stage) for r in newest.collect()] == [(5, "Negotiation")]
    assert pipeline.open_book_deals(spark, folder, latest=None).count() == 1
    assert pipeline.top_open_deals_per_rep(spark, folder, latest=None).count() == 1
    assert pipeline.open_book_deals(spark, folder).count() == 5
