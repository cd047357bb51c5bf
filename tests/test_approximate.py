"""Approximate queries stay within their stated error of the exact answers."""

import math

import pytest

from quotaline.plans import bookings, pipeline, quality, velocity
from quotaline.plans.sql_common import CURRENT, MERGED, OPEN_LIST, with_ctes
from tests import support


def _rank_ok(value, sorted_values, q):
    """The value sits at a position within 1% of n (rounded up) of ceil(q * n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= slack for p in positions)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sales_cycle_percentiles_rank_error(spark, folder):
    sf = support.data_dir(folder)
    got = bookings.sales_cycle_percentiles(spark, sf).collect()
    con = support.duck(sf)
    sql = with_ctes(CURRENT) + """
      SELECT deal_type, CASE WHEN deal_stage = 'Closed Won' THEN 'won' ELSE 'lost' END AS outcome,
             list(date_diff('day', created_date, close_date) ORDER BY date_diff('day', created_date, close_date)) AS ages
      FROM cur WHERE deal_stage IN ('Closed Won', 'Closed Lost') AND date_diff('day', created_date, close_date) > 0
      GROUP BY ALL"""
    exact = {(r[0], r[1]): r[2] for r in con.sql(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        ages = exact[(r.deal_type, r.outcome)]
        assert r.closed_deals == len(ages)
        assert _rank_ok(r.p50_days, ages, 0.5) and _rank_ok(r.p90_days, ages, 0.9)


def test_open_amount_quantiles_rank_error(spark):
    sf = support.data_dir("sf0.01")
    got = pipeline.open_amount_quantiles(spark, sf).collect()
    sql = with_ctes(MERGED) + f"""
      SELECT forecast_category, list(amount ORDER BY amount) FROM merged
      WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST} AND amount IS NOT NULL GROUP BY 1"""
    exact = {r[0]: r[1] for r in support.duck(sf).sql(sql).fetchall()}
    assert len(got) == len(exact)
    for r in got:
        amounts = exact[r.forecast_category]
        assert r.open_deals == len(amounts)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)]:
            assert _rank_ok(v, amounts, q)


def test_distinct_estimates_within_three_percent(spark):
    sf = support.data_dir("sf0.01")
    got = {r.snapshot_date: r for r in velocity.approx_distinct_deals_weekly(spark, sf).collect()}
    exact = support.duck(sf).sql(
        "SELECT snapshot_date, count(*), count(DISTINCT deal_id), count(DISTINCT owner_id) FROM deals_snapshot "
        "WHERE snapshot_date IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n, deals, owners in exact:
        r = got[day]
        assert r.row_count == n
        assert abs(r.approx_deals - deals) <= 0.03 * deals
        assert abs(r.approx_owners - owners) <= 0.03 * owners


def test_column_profile_within_five_percent(spark):
    sf = support.data_dir("odd")
    got = quality.column_profile(spark, sf).collect()
    assert len(got) == 35
    con = support.duck(sf)
    for r in got:
        n, nulls, distinct = con.sql(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}"
        ).fetchall()[0]
        assert (r.row_count, r.nulls) == (n, nulls), r
        assert abs(r.approx_distinct - distinct) <= 0.05 * distinct, r


def test_stage_conversion_time_against_brute_force(spark):
    sf = support.data_dir("sf0.01")
    got = {(r.account_size, r.stage): r for r in velocity.stage_conversion_time(spark, sf).collect()}
    sql = with_ctes(MERGED, CURRENT) + """
      , f AS (SELECT deal_id, stage, min(snapshot_date) AS w FROM merged
              WHERE stage IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost')
              GROUP BY ALL)
      , s AS (SELECT deal_id, w AS start FROM f WHERE stage = 'Prospecting')
      SELECT coalesce(c.account_size, 'Unknown') AS size, f.stage, list(date_diff('day', s.start, f.w) ORDER BY date_diff('day', s.start, f.w))
      FROM f JOIN s USING (deal_id) LEFT JOIN cur c USING (deal_id)
      WHERE f.stage <> 'Prospecting' AND f.w >= s.start GROUP BY ALL"""
    exact = {(r[0], r[1]): r[2] for r in support.duck(sf).sql(sql).fetchall()}
    assert set(got) == set(exact)
    for key, days in exact.items():
        r = got[key]
        assert r.deals == len(days)
        assert r.max_weeks == max(days) / 7.0
        mean = sum(days) / len(days) / 7.0
        assert abs(r.avg_weeks - mean) <= 0.05 + 1e-9
        assert _rank_ok(round(r.p50_weeks * 7), days, 0.5) and _rank_ok(round(r.p90_weeks * 7), days, 0.9)
