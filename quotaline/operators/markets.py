"""Why and when a market's bookings changed, and which roles brought them in."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st

BASE_PERIOD = (dt.date(2024, 10, 1), dt.date(2024, 12, 31))
MARKET = ["account_industry", "account_region"]
MONEY = "decimal(38,2)"


def _closed(current: DataFrame) -> DataFrame:
    return current.filter(F.col("deal_stage").isin(st.WON, st.LOST) & F.col("close_date").isNotNull())


def _market() -> list[Column]:
    return [F.coalesce(c, F.lit("Unknown")).alias(c) for c in MARKET]


def bookings_change_drivers(current: DataFrame, period=config.PERIOD, base_period=BASE_PERIOD) -> DataFrame:
    """Per market, how the number of closed deals, their win rate and their size moved won revenue.

    Won revenue is the product of the three.  What a factor adds depends on which
    of them changes first, so its effect is the mean over all six orders (its
    Shapley value); the effects add up to the change.  A factor that one period
    cannot state, such as the deal size without won deals, takes the other's value.
    """
    closed = _closed(current)
    measures = []
    for name, dates in (("0", base_period), ("1", period)):
        won = st.in_range(F.col("close_date"), dates) & (F.col("deal_stage") == st.WON)
        measures += [
            F.count_if(st.in_range(F.col("close_date"), dates)).alias("closed" + name),
            F.count_if(won).alias("won" + name),
            F.coalesce(F.sum(F.when(won, F.col("deal_amount"))), F.lit(0)).cast(MONEY).alias("amount" + name),
        ]
    in_either = st.in_range(F.col("close_date"), period) | st.in_range(F.col("close_date"), base_period)
    sums = closed.filter(in_either).groupBy(*_market()).agg(*measures)

    def factor(top: str, below: str, t: str) -> Column:
        here, there = (F.try_divide(F.col(top + x).cast("double"), F.col(below + x)) for x in (t, "10"[int(t)]))
        return F.coalesce(here, there, F.lit(0.0))

    factors = {
        "count": [F.col("closed" + t).cast("double") for t in "01"],
        "win_rate": [factor("won", "closed", t) for t in "01"],
        "deal_size": [factor("amount", "won", t) for t in "01"],
    }

    def effect(name: str) -> Column:
        (a0, a1), (b0, b1) = (f for n, f in factors.items() if n != name)
        return F.round((factors[name][1] - factors[name][0]) * (2 * a0 * b0 + 2 * a1 * b1 + a0 * b1 + a1 * b0) / 6, 2)

    return sums.select(
        *MARKET, F.col("amount0").alias("base_amount"), F.col("amount1").alias("amount"),
        *[effect(name).alias(f"{name}_effect") for name in factors],
    )


def bookings_by_role_held(current: DataFrame, owners: DataFrame) -> DataFrame:
    """Won and lost deals per role that the rep held on the day of closing.

    Deals are summed per owner and day first, so an owner of very many deals
    sends few rows and every deal counts once, however many roles overlap.
    """
    won, amount = F.col("deal_stage") == st.WON, F.coalesce("deal_amount", F.lit(0))
    days = _closed(current).groupBy("owner_id", "close_date").agg(
        F.count_if(won).alias("deals_won"), F.count_if(~won).alias("deals_lost"),
        F.sum(F.when(won, amount).otherwise(0)).cast(MONEY).alias("won_amount"),
        F.sum(F.when(won, 0).otherwise(amount)).cast(MONEY).alias("lost_amount"),
    )
    roles = owners.select(F.col("owner_id").alias("rep_id"), "role", "role_start_date", "role_end_date").distinct()
    day = F.col("close_date")
    held = (
        (F.col("owner_id") == F.col("rep_id"))
        & (F.col("role_start_date").isNull() | (F.col("role_start_date") <= day))
        & (F.col("role_end_date").isNull() | (F.col("role_end_date") >= day))
    )
    newest = Window.partitionBy("owner_id", "close_date").orderBy(F.desc_nulls_last("role_start_date"), "role")
    return (
        days.join(roles, held, "left")
        .withColumn("n", F.row_number().over(newest)).filter(F.col("n") == 1)
        .groupBy("role")
        .agg(
            F.sum("deals_won").alias("deals_won"), F.sum("deals_lost").alias("deals_lost"),
            F.sum("won_amount").cast(MONEY).alias("won_amount"), F.sum("lost_amount").cast(MONEY).alias("lost_amount"),
        )
    )


def steady_periods(closed: np.ndarray, won: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """The cheapest split of a series of weeks into periods of one win rate, as first and last positions.

    A period costs the negative log-likelihood of its wins plus ``penalty``.
    Splits of equal cost, apart from rounding, go to the one with fewer periods.
    """
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (closed, won))
    best, count, start = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        total, wins = n[end] - n[:end], k[end] - k[:end]
        cost = best[:end] + penalty
        for part in (wins, total - wins):
            cost = cost - part * np.log(np.where(part > 0, part, 1) / total)
        cost = np.round(cost, 9)
        start[end] = np.lexsort((count[:end], cost))[0]
        best[end], count[end] = cost[start[end]], count[start[end]] + 1
    out, end = [], len(closed)
    while end:
        out.append((int(start[end]), end - 1))
        end = start[end]
    return out[::-1]


def win_rate_shifts(current: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Per market, the periods between which its win rate really changed.

    Deals are counted per market and week first, so the search for the best
    split gets one row per week of the calendar, whatever the number of deals.
    """
    week = F.date_trunc("week", "close_date").cast("date").alias("week")
    weeks = _closed(current).groupBy(*_market(), week).agg(
        F.count("*").alias("closed"), F.count_if(F.col("deal_stage") == st.WON).alias("won")
    )

    def split(market: pd.DataFrame) -> pd.DataFrame:
        m = market.sort_values("week", ignore_index=True)
        rows = []
        for a, b in steady_periods(m.closed.to_numpy(), m.won.to_numpy(), penalty):
            closed, won = int(m.closed[a : b + 1].sum()), int(m.won[a : b + 1].sum())
            rows.append((*m.loc[a, MARKET], m.week[a], m.week[b], closed, won, won / closed))
        return pd.DataFrame(rows)

    return weeks.groupBy(*MARKET).applyInPandas(
        split, "account_industry string, account_region string, period_start date, period_end date, "
        "closed_deals bigint, won_deals bigint, win_rate double",
    )
