"""Answers from weekly summaries against exact ones, and updates that touch changed weeks only."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotaline.operators import week_summaries
from quotaline.plans import inputs, week_store
from tests import support


def _check(got, rows):
    assert got
    for r in got:
        here = [x for x in rows if r.range_start <= x.snapshot_date <= r.range_end]
        deals, amounts = {x.deal_id for x in here}, sorted(x.amount for x in here if x.amount is not None)
        assert r.weeks == len({x.snapshot_date for x in here}) and abs(r.deals - len(deals)) <= 0.05 * len(deals)
        for q, value in ((0.5, r.p50_amount), (0.9, r.p90_amount)):
            spots = [n for n, a in enumerate(amounts, 1) if a == value]
            assert min(abs(n - math.ceil(q * len(amounts))) for n in spots) <= math.ceil(0.03 * len(amounts))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarter_ranges_are_close_to_exact(spark, folder):
    sf = support.data_dir(folder)
    rows = week_summaries.open_rows(inputs.merged_snapshots(spark, sf)).collect()
    got = week_store.date_range_summary(spark, sf).collect()
    quarters = {(r.snapshot_date.year, (r.snapshot_date.month - 1) // 3) for r in rows}
    assert len(got) == len(quarters) * (len(quarters) + 1) // 2
    _check(got, rows)


def test_only_changed_weeks_are_written(spark):
    merged = inputs.merged_snapshots(spark, support.data_dir("odd"))
    name = "test_week_summaries"
    week_store.store_week_summaries(merged, name)

    def files():
        found = spark.table(f"gold.{name}").select("snapshot_date", F.input_file_name().alias("f"))
        return {r.snapshot_date: r.f for r in found.collect()}

    before = files()
    day, gone = sorted(before)[3:5]
    changed = merged.withColumn("amount", F.when(F.col("snapshot_date") == F.lit(day), 7).otherwise(F.col("amount")).cast("decimal(18,2)"))
    stored = week_store.store_week_summaries(changed.filter(F.col("snapshot_date") != F.lit(gone)), name)
    after = files()
    assert {d for d in before if before[d] != after[d]} == {day, gone}
    got = week_summaries.summarise_ranges(stored, [(day, day), (gone, gone), (dt.date(1990, 1, 1), dt.date(1990, 2, 1))]).collect()
    assert [(r.range_start, r.p50_amount) for r in got] == [(day, 7)]
