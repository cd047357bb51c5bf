"""After every delivery the stored snapshots and the report equal a full rebuild, and the log counts what changed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotaline.operators import merge, openbook
from quotaline.sources import lake
from quotaline.sources.exports import read_export
from quotaline.streaming import report_refresh
from tests import support


def test_deliveries_equal_a_rebuild(spark, monkeypatch):
    rows = read_export(spark, support.data_dir("odd"), "deals_snapshot").filter("loaded_at >= '2025-02-01'").cache()
    tag, before = "test", {}
    # The second delivery is cut short before its log entry and comes again.
    months = ["2025-02", "2025-03", "2025-04", "2025-07"]
    for n, end in enumerate(months[1:]):
        so_far = rows.filter(F.col("loaded_at") < F.lit(f"{end}-01").cast("timestamp"))
        if n == 1:
            with monkeypatch.context() as m:
                m.setattr(report_refresh, "weekly_report", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    report_refresh.refresh_report(so_far, tag)
        log = {str(r.delivery_month)[:7]: r for r in report_refresh.refresh_report(so_far, tag).collect()}
        full = merge.merge_snapshots(so_far)
        stored = report_refresh.delivered_snapshots(spark, tag)
        assert support.norm_rows(stored.collect()) == support.norm_rows(full.collect())
        report = openbook.weekly_open_book_history(full)
        now = report_refresh.weekly_report(spark, tag)
        assert support.norm_rows(now.select(*report.columns).collect()) == support.norm_rows(report.collect())
        after = {(r.deal_id, r.snapshot_date): tuple(r)[:-1] for r in full.collect()}
        if n < 2:
            r = log[months[n]]
            changed = [k for k in after if k in before and before[k] != after[k]]
            added = after.keys() - before.keys()
            assert (r.keys_added, r.keys_changed) == (len(added), len(changed))
            assert r.weeks_updated == len({d for _, d in [*added, *changed]})
            top = report.orderBy(F.desc("snapshot_date")).first()
            assert (r.latest_week, r.open_amount) == (top.snapshot_date, top.open_amount)
        before = after
    assert sum(r.rows_received for r in log.values()) == so_far.count()
    assert len(log) == lake.read_table(spark, "silver", report_refresh._names(tag)["log"]).count()


JANUARY, FEBRUARY = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
# Made-up changes: month of delivery, deal, stage and amount, all of one week.
CHANGES = [
    (JANUARY, 1, "Proposal", 10), (FEBRUARY, 1, "Closed Won", 10),  # leaves the book
    (JANUARY, 2, "Closed Lost", 5), (FEBRUARY, 2, "Closed Lost", 5),  # delivered again as it was
    (JANUARY, 3, None, 7), (FEBRUARY, 3, "Proposal", None),  # enters it without an amount
    (FEBRUARY, 4, "Closed Won", None),
]


def test_closed_deals_count_as_added_and_changed(spark):
    changes = spark.createDataFrame(CHANGES, "delivery_month date, deal_id bigint, stage string, amount int").selectExpr(
        "deal_id", "date '2025-01-06' AS snapshot_date", "stage", "'Commit' AS forecast_category", "cast(amount AS decimal(18,2)) AS amount",
        "date '2025-03-01' AS close_date", "7L AS owner_id", "cast(delivery_month AS timestamp) AS loaded_at", "delivery_month",
    )
    week = dt.date(2025, 1, 6)
    effects = report_refresh.delivery_effects(changes, [], [JANUARY, FEBRUARY])
    assert {tuple(r) for r in effects.collect()} == {(JANUARY, week, 3, 0, 1, 10, 9, 10, 0), (FEBRUARY, week, 1, 2, 0, -10, -9, -10, 0)}
    later = report_refresh.delivery_effects(changes, [JANUARY], [FEBRUARY])
    assert [tuple(r) for r in later.collect()] == [(FEBRUARY, week, 1, 2, 0, -10, -9, -10, 0)]


def test_changes_are_followed_in_one_pass(spark):
    rows = merge.merge_snapshots(read_export(spark, support.data_dir("sf0.001"), "deals_snapshot"))
    effects = report_refresh.delivery_effects(rows.withColumn("delivery_month", F.trunc("loaded_at", "month")), [], [JANUARY, FEBRUARY])
    assert effects._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
