"""Forecast calibration from history: empirical category win rates and a stage chain.

The stage chain is a Markov chain over the six canonical stages estimated
from consecutive weekly rows.  Spark counts the transitions over the whole
history; the result is at most 6 x 6 counts (the stage vocabulary), which is
the only thing brought to the driver to solve the absorption equations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.operators.history import by_deal, deal_outcomes
from quotaline.operators.openbook import open_rows_on
from quotaline.functions.numeric import rounded_ratio


def empirical_category_win_rates(merged: DataFrame, cutoff) -> DataFrame:
    """How often open observations of each category on or before ``cutoff`` went on to win."""
    obs = merged.filter((F.col("snapshot_date") <= F.lit(cutoff)) & st.is_open_canonical(F.col("stage")))
    joined = obs.select("deal_id", "forecast_category").join(deal_outcomes(merged), "deal_id", "left")
    won = F.count_if(F.col("outcome") == "won")
    lost = F.count_if(F.col("outcome") == "lost")
    out = joined.groupBy("forecast_category").agg(
        F.count("*").alias("observations"),
        F.countDistinct("deal_id").alias("deals"),
        won.alias("won_obs"),
        lost.alias("lost_obs"),
    )
    total = F.col("won_obs") + F.col("lost_obs")
    return out.withColumn("win_rate", F.when(total > 0, F.col("won_obs") / total))


def calibrated_forecast(
    merged: DataFrame, cutoff, latest=config.LATEST, weights=None, other_weight=None
) -> DataFrame:
    """The latest open book weighted by observed win rates instead of fixed weights."""
    rates = empirical_category_win_rates(merged, cutoff).select(
        F.col("forecast_category").alias("_c"), F.col("win_rate").alias("_r")
    )
    other = float(config.OTHER_WEIGHT if other_weight is None else other_weight)
    book = open_rows_on(merged, latest).groupBy("forecast_category").agg(
        F.count("*").alias("open_deals"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("open_amount"),
    )
    fixed = st.category_weight(F.col("forecast_category"), weights, other_weight).cast("double")
    joined = book.join(rates, F.col("forecast_category").eqNullSafe(F.col("_c")), "left")
    rate = F.coalesce(F.col("_r"), F.lit(other))
    amount = F.col("open_amount").cast("double")
    return joined.select(
        "forecast_category", "open_deals", "open_amount",
        rate.alias("rate"),
        (amount * rate).alias("calibrated_amount"),
        (amount * fixed).alias("fixed_weight_amount"),
    )


def stage_steps(merged: DataFrame) -> DataFrame:
    """Counts of weekly steps between canonical stages, staying in a stage included."""
    rows = merged.filter(F.col("stage").isin(*st.STAGES)).select("deal_id", "snapshot_date", "stage")
    steps = rows.select(F.lag("stage").over(by_deal()).alias("from_stage"), F.col("stage").alias("to_stage"))
    return (
        steps.filter(F.col("from_stage").isin(*st.OPEN_STAGES))
        .groupBy("from_stage", "to_stage")
        .agg(F.count("*").alias("steps"))
    )


def _chain(merged: DataFrame):
    """Transition matrix over open stages (Q), to won/lost (R) and which open stages have steps."""
    counts = stage_steps(merged).collect()  # at most 4 x 6 rows: the stage vocabulary
    idx = {s: i for i, s in enumerate(st.STAGES)}
    c = np.zeros((4, 6))
    for r in counts:
        c[idx[r["from_stage"]], idx[r["to_stage"]]] += r["steps"]
    out = c.sum(axis=1)
    has = out > 0
    p = np.divide(c, out[:, None], out=np.zeros_like(c), where=has[:, None])
    return p[:, :4], p[:, 4], p[:, 5], has


def _absorb(q: np.ndarray, r: np.ndarray, tol: float = 1e-12) -> np.ndarray:
    """Least solution of x = r + Q x: exact solve when I - Q is regular, else value iteration."""
    a = np.eye(len(r)) - q
    if np.linalg.matrix_rank(a) == len(r):
        return np.linalg.solve(a, r)
    x = np.zeros_like(r)
    while True:
        nxt = r + q @ x
        if np.max(np.abs(nxt - x)) <= tol:
            return nxt
        x = nxt


def markov_win_probability(merged: DataFrame) -> DataFrame:
    q, won, lost, has = _chain(merged)
    w = _absorb(q, won)
    lo = _absorb(q, lost)
    rows = [
        (s, float(w[i]), float(lo[i]), float(1.0 - w[i] - lo[i]))
        for i, s in enumerate(st.OPEN_STAGES)
        if has[i]
    ]
    return merged.sparkSession.createDataFrame(
        rows, "stage string, win_probability double, loss_probability double, never_closes double"
    )


def expected_weeks_to_close(merged: DataFrame) -> DataFrame:
    q, won, lost, has = _chain(merged)
    closes = _absorb(q, won + lost)
    sure = closes >= 1.0 - 1e-9
    rows = []
    e = np.full(4, np.nan)
    if sure.any():
        sub = np.where(sure)[0]
        qs = q[np.ix_(sub, sub)]
        e[sub] = np.linalg.solve(np.eye(len(sub)) - qs, np.ones(len(sub)))
    for i, s in enumerate(st.OPEN_STAGES):
        if has[i]:
            rows.append((s, float(e[i]) if sure[i] else None))
    return merged.sparkSession.createDataFrame(rows, "stage string, expected_weeks double")


def forecast_call_history(merged: DataFrame, current: DataFrame) -> DataFrame:
    """Every snapshot week's calls for its own calendar quarter against what that quarter finally booked.

    Calls are the open rows of the week whose close date falls in the week's
    quarter, summed by canonical category; the outcome is the won amount of
    current deals closing in that quarter.  Both sides are aggregated before
    they meet, so the join is between one row per week and one per quarter.
    """
    day = F.col("snapshot_date")
    quarter = F.trunc(day, "quarter")
    close = F.col("close_date")
    in_quarter = close.isNotNull() & (F.trunc(close, "quarter") == quarter)
    rows = merged.filter(st.is_open_canonical(F.col("stage")) & in_quarter)
    cat = F.col("forecast_category")

    def called(name):
        return F.coalesce(F.sum(F.when(cat == name, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")

    calls = rows.groupBy("snapshot_date").agg(
        F.count("*").alias("open_deals_in_quarter"),
        called("Commit").alias("called_commit"),
        called("Best Case").alias("called_best_case"),
        called("Pipeline").alias("called_pipeline"),
    )
    weeks = merged.select("snapshot_date").distinct().withColumn("quarter_start", quarter)
    won = (
        current.filter((F.col("deal_stage") == st.WON) & F.col("close_date").isNotNull())
        .groupBy(F.trunc("close_date", "quarter").alias("quarter_start"))
        .agg(F.sum("deal_amount").alias("_won"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    out = weeks.join(calls, "snapshot_date", "left").join(won, "quarter_start", "left").select(
        "snapshot_date", "quarter_start",
        F.coalesce("open_deals_in_quarter", F.lit(0)).cast("long").alias("open_deals_in_quarter"),
        F.coalesce("called_commit", zero).alias("called_commit"),
        F.coalesce("called_best_case", zero).alias("called_best_case"),
        F.coalesce("called_pipeline", zero).alias("called_pipeline"),
        F.coalesce("_won", zero).cast("decimal(38,2)").alias("won_in_quarter"),
    )
    return out.withColumn(
        "commit_coverage_pct", rounded_ratio(F.col("won_in_quarter"), F.col("called_commit"))
    ).withColumn(
        "realistic_gap", (F.col("won_in_quarter") - F.col("called_commit") - F.col("called_best_case")).cast("decimal(38,2)")
    )
