"""Predicted close dates: better than the recorded ones, from nothing but the past, with unfinished deals counted fairly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotaline.operators import close_dates
from quotaline.plans import inputs
from tests import support

OPEN = ("Prospecting", "Qualification", "Proposal", "Negotiation")


@pytest.fixture(scope="module")
def merged(spark):
    return inputs.merged_snapshots(spark, support.data_dir("sf0.01")).cache()


def test_later_weeks_do_not_change_a_prediction(merged):
    day = dt.date(2024, 9, 30)

    def at(rows):
        found = close_dates.predicted_close_dates(rows).filter(F.col("call_date") == F.lit(day))
        return {r.deal_id: r.predicted_date for r in found.collect()}

    assert at(merged) == at(merged.filter(F.col("snapshot_date") <= F.lit(day)))


def test_half_have_ended_counts_unfinished_cases(spark):
    # Ten cases: two end at step 1, four stop being watched at 2, two of the four left end at 3.
    times = spark.createDataFrame([("a", 1, 2, 2), ("a", 2, 4, 0), ("a", 3, 2, 2), ("a", 9, 2, 0), ("b", 4, 3, 1)], "g string, step int, n int, ended int")
    assert [tuple(r) for r in close_dates.median_share(times, ["g"]).collect()] == [("a", 3)]
