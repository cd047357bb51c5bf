"""The stage chain against an independent solver, and the calibrated forecast."""

import numpy as np
import pytest

from quotaline.plans import forecasting
from quotaline.plans.sql_common import MERGED, with_ctes
from tests import support

STAGES = ["Prospecting", "Qualification", "Proposal", "Negotiation", "Closed Won", "Closed Lost"]


def _chain_by_iteration(sf):
    """Transition counts with SQL, absorption and expected steps by plain iteration."""
    sql = with_ctes(MERGED) + """
      SELECT f, t, count(*) FROM (
        SELECT lag(stage) OVER (PARTITION BY deal_id ORDER BY snapshot_date) AS f, stage AS t
        FROM merged WHERE stage IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation', 'Closed Won', 'Closed Lost'))
      WHERE f IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation') GROUP BY ALL"""
    c = np.zeros((4, 6))
    for f, t, n in support.duck(sf).sql(sql).fetchall():
        c[STAGES.index(f), STAGES.index(t)] = n
    p = c / c.sum(axis=1, keepdims=True)
    win, loss, steps = np.zeros(4), np.zeros(4), np.zeros(4)
    for _ in range(200000):
        win2 = p[:, 4] + p[:, :4] @ win
        loss2 = p[:, 5] + p[:, :4] @ loss
        steps2 = 1 + p[:, :4] @ steps
        done = max(abs(win2 - win).max(), abs(loss2 - loss).max(), abs(steps2 - steps).max()) < 1e-13
        win, loss, steps = win2, loss2, steps2
        if done:
            break
    return win, loss, steps


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_markov_chain_matches_iteration(spark, folder):
    sf = support.data_dir(folder)
    win, loss, steps = _chain_by_iteration(sf)
    got = {r.stage: r for r in forecasting.markov_win_probability(spark, sf).collect()}
    weeks = {r.stage: r.expected_weeks for r in forecasting.expected_weeks_to_close(spark, sf).collect()}
    assert set(got) == set(STAGES[:4])
    for i, s in enumerate(STAGES[:4]):
        assert got[s].win_probability == pytest.approx(win[i], abs=1e-9)
        assert got[s].loss_probability == pytest.approx(loss[i], abs=1e-9)
        assert got[s].never_closes == pytest.approx(1 - win[i] - loss[i], abs=1e-9)
        assert weeks[s] == pytest.approx(steps[i], rel=1e-6)


def test_calibrated_forecast_uses_observed_rates(spark):
    sf = support.data_dir("sf0.01")
    rates = {r.forecast_category: r.win_rate for r in forecasting.empirical_category_win_rates(spark, sf).collect()}
    fixed = {"Commit": 0.9, "Best Case": 0.5, "Pipeline": 0.2}
    for r in forecasting.calibrated_forecast(spark, sf).collect():
        expected_rate = rates.get(r.forecast_category)
        expected_rate = 0.1 if expected_rate is None else expected_rate
        assert r.rate == pytest.approx(expected_rate)
        assert r.calibrated_amount == pytest.approx(float(r.open_amount) * expected_rate)
        assert r.fixed_weight_amount == pytest.approx(float(r.open_amount) * fixed.get(r.forecast_category, 0.1))
