"""Change drivers against all orders of change; win-rate periods against trying every split."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaline.operators import markets
from quotaline.plans import inputs
from quotaline.plans import markets as plans
from tests import support


def test_driver_effects_are_means_over_all_orders_and_add_up(spark):
    sf = support.data_dir("sf0.01")
    got = plans.bookings_change_drivers(spark, sf).collect()
    closed = inputs.current_deals(spark, sf).filter("deal_stage IN ('Closed Won', 'Closed Lost')").collect()
    for r in got:
        assert abs(float(r.amount - r.base_amount) - r.count_effect - r.win_rate_effect - r.deal_size_effect) < 0.02
        factors = []
        for lo, hi in (markets.BASE_PERIOD, markets.config.PERIOD):
            here = [
                d for d in closed if d.close_date and lo <= d.close_date <= hi
                and (d.account_industry or "Unknown", d.account_region or "Unknown") == (r.account_industry, r.account_region)
            ]
            won = [float(d.deal_amount or 0) for d in here if d.deal_stage == "Closed Won"]
            factors.append([len(here), len(won) / len(here) if here else None, sum(won) / len(won) if won else None])
        before, after = ([x if x is not None else y or 0 for x, y in zip(a, b)] for a, b in (factors, factors[::-1]))
        effects = [0.0] * 3
        for order in itertools.permutations(range(3)):
            now = list(before)
            for k in order:
                value = math.prod(now)
                now[k] = after[k]
                effects[k] += (math.prod(now) - value) / 6
        assert [r.count_effect, r.win_rate_effect, r.deal_size_effect] == pytest.approx(effects, abs=0.011)


def _cost(closed, won, penalty):
    n, k = sum(closed), sum(won)
    return penalty - sum(x * math.log(x / n) for x in (k, n - k) if x)


def test_periods_are_the_cheapest_split():
    rng = random.Random(4)
    for _ in range(60):
        closed = [rng.randrange(1, 40) for _ in range(rng.randrange(1, 9))]
        won = [rng.randrange(0, c + 1) for c in closed]
        best = min(
            (round(sum(_cost(closed[a:b], won[a:b], 2.0) for a, b in zip((0, *cuts), (*cuts, len(closed)))), 9), len(cuts))
            for n in range(len(closed)) for cuts in itertools.combinations(range(1, len(closed)), n)
        )
        got = markets.steady_periods(np.array(closed), np.array(won), 2.0)
        assert [a for a, _ in got] == [0, *(b + 1 for _, b in got[:-1])] and got[-1][1] == len(closed) - 1
        assert (round(sum(_cost(closed[a : b + 1], won[a : b + 1], 2.0) for a, b in got), 9), len(got) - 1) == best


def test_shifts_find_a_planted_change_and_count_every_deal(spark):
    weeks = [(n, w, k) for n in range(40) for w, k in (("level", 20), ("drops", 20 if n < 25 else 8))]
    rows = [
        (f"2024-01-01", n, w, "Closed Won" if d < k else "Closed Lost") for n, w, k in weeks for d in range(40)
    ]
    deals = spark.createDataFrame(rows, "day string, n int, account_region string, deal_stage string").select(
        F.lit(None).cast("string").alias("account_industry"), "account_region", "deal_stage",
        F.date_add(F.col("day").cast("date"), F.col("n") * 7 + F.col("n") % 7).alias("close_date"),
    )
    got = sorted(tuple(r) for r in markets.win_rate_shifts(deals).collect())
    assert [(r[0], r[1], str(r[2]), r[4], r[5]) for r in got] == [
        ("Unknown", "drops", "2024-01-01", 1000, 500), ("Unknown", "drops", "2024-06-24", 600, 120),
        ("Unknown", "level", "2024-01-01", 1600, 800),
    ]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_shifts_cover_all_closed_deals(spark, folder):
    sf = support.data_dir(folder)
    total = inputs.current_deals(spark, sf).filter("deal_stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL").count()
    assert plans.win_rate_shifts(spark, sf).agg(F.sum("closed_deals")).first()[0] == total
