"""Predicted bookings: better than repeating the last quarter, from nothing but the past."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotaline.operators import next_quarter
from quotaline.plans import inputs
from tests import support


@pytest.fixture(scope="module")
def tables(spark):
    sf = support.data_dir("sf0.1")
    return inputs.merged_snapshots(spark, sf).cache(), inputs.current_deals(spark, sf).cache()


def test_predictions_beat_repeating_the_quarter(tables):
    merged, current = tables
    rows = next_quarter.next_quarter_bookings(merged, current).collect()
    booked = defaultdict(float)
    for d in current.filter("deal_stage = 'Closed Won' AND close_date IS NOT NULL").collect():
        booked[d.account_region or "Unknown", next_quarter.quarter_start(d.close_date)] += float(d.deal_amount or 0)
    assert len(rows) == len({(r.call_date, r.account_region) for r in rows}) == 6 * len({r.account_region for r in rows})
    error, repeated = 0.0, 0.0
    for r in rows:
        assert r.predicted_amount == pytest.approx(r.from_open_deals + r.from_new_deals) and r.from_open_deals >= 0 <= r.from_new_deals
        following = booked[r.account_region, next_quarter.quarter_start(r.call_date, 1)]
        assert (r.booked_amount is None) == (r.call_date >= dt.date(2025, 3, 31))
        if r.booked_amount is not None:
            assert float(r.booked_amount) == pytest.approx(following)
            if r.call_date != min(x.call_date for x in rows):
                error += abs(r.predicted_amount - following)
                repeated += abs(booked[r.account_region, next_quarter.quarter_start(r.call_date)] - following)
    assert error < 0.8 * repeated


def test_later_weeks_do_not_change_a_prediction(tables):
    merged, current = tables
    day = dt.date(2024, 9, 30)

    def at(rows):
        found = next_quarter.next_quarter_bookings(rows, current).filter(F.col("call_date") == F.lit(day))
        return {r.account_region: round(r.predicted_amount, 4) for r in found.collect()}

    assert at(merged) == at(merged.filter(F.col("snapshot_date") <= F.lit(day)))
