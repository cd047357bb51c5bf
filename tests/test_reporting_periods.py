"""Reporting tables of a quarter other than the default one."""

import datetime as dt

from quotaline import config
from quotaline.plans import backfill, refresh
from quotaline.sources import lake
from tests import support


def test_another_quarter_by_refresh_and_by_backfill(spark):
    sf = support.data_dir("sf0.001")
    every = {r.quarter: r for r in backfill.quarterly_backfill(spark, sf).collect()}
    kept = lake.table_version(spark, "gold_2025_q1", "weighted_forecast")
    alone = backfill.quarterly_backfill(spark, sf, quarters=[dt.date(2024, 10, 1)]).collect()
    assert alone == [every["2024 Q4"]]
    assert lake.table_version(spark, "gold_2025_q1", "weighted_forecast") == kept

    latest = dt.date(2024, 12, 30)
    reporting = config.Reporting(
        period=(dt.date(2024, 10, 1), dt.date(2024, 12, 31)), next_period=(dt.date(2025, 1, 1), dt.date(2025, 3, 31)),
        latest=latest, as_of=latest, baseline=every["2024 Q4"].won_revenue,
    )
    refresh.full_refresh(spark, sf, reporting=reporting)
    for name in ("period_bookings", "open_book_coverage", "weighted_forecast", "open_book_by_category", "open_book_by_rep"):
        refreshed = lake.read_table(spark, "gold", name).collect()
        assert refreshed, name
        assert support.norm_rows(refreshed) == support.norm_rows(lake.read_table(spark, "gold_2024_q4", name).collect()), name
