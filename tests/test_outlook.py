"""Reassignment of orphaned deals and the range of bookings, whose results leave some freedom."""

from collections import Counter
from itertools import product

import pytest

from quotaline.plans import pipeline
from tests import support


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_orphaned_deals_are_spread_evenly(spark, folder):
    sf = support.data_dir(folder)
    plan = pipeline.reassign_orphaned_deals(spark, sf).collect()
    orphaned = pipeline.orphaned_open_deals(spark, sf).collect()
    assert Counter((r.deal_id, r.amount, r.old_owner_id) for r in plan) == Counter(
        (r.deal_id, r.amount, r.owner_id) for r in orphaned
    )
    reps = {}
    for r in pipeline.inputs.current_owners(spark, sf).collect():
        if r.is_active and r.role != "Queue" and r.segment is not None:
            reps.setdefault(r.segment.strip().lower(), []).append(r.owner_id)
    given = Counter(r.new_owner_id for r in plan)
    for r in plan:
        team = reps.get((r.segment or "").strip().lower(), []) if r.segment is not None else []
        assert (r.new_owner_id in team) if team else r.new_owner_id is None
    for team in reps.values():
        loads = [given[rep] for rep in team]
        assert max(loads) - min(loads) <= 1


def test_range_matches_all_outcomes_of_a_small_book(spark):
    # A made-up book: the amounts repeat, one is missing and one is negative.
    book = [(1, "Commit", 100.0), (2, "Commit", 100.0), (3, "Best Case", 250.5), (4, "Pipeline", None),
            (5, None, -40.0), (6, "Pipeline", 900.0)]
    merged = spark.createDataFrame(
        [(d, "Proposal", c, a) for d, c, a in book], "deal_id long, stage string, forecast_category string, amount double"
    ).selectExpr("*", "DATE '2025-06-09' AS snapshot_date")
    current = spark.createDataFrame([(1, "EMEA"), (2, None)], "deal_id long, account_region string")
    rows = {r.account_region: r for r in pipeline.outlook.bookings_range(merged, current).collect()}
    assert {k: r.open_deals for k, r in rows.items()} == {"EMEA": 1, "Unknown": 5, None: 6}

    chance = {"Commit": 0.9, "Best Case": 0.5, "Pipeline": 0.2}
    totals = Counter()
    for wins in product([0, 1], repeat=len(book)):
        p = 1.0
        for won, (_, c, _a) in zip(wins, book):
            p *= chance.get(c, 0.1) if won else 1 - chance.get(c, 0.1)
        totals[sum(a or 0 for won, (_, _c, a) in zip(wins, book) if won)] += p
    whole = rows[None]
    assert whole.expected_amount == pytest.approx(sum(t * p for t, p in totals.items()))
    for q, value in ((0.1, whole.p10), (0.5, whole.p50), (0.9, whole.p90)):
        assert sum(p for t, p in totals.items() if t < value) <= q + 0.02
        assert sum(p for t, p in totals.items() if t <= value) >= q - 0.02
