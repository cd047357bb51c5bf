"""Reporting tables for past quarters, each built with its own dates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline import config
from quotaline.operators import bookings, openbook
from quotaline.plans import inputs
from quotaline.plans.sql_common import (
    STG_DEALS, STG_OWNERS, STG_SNAPSHOT, ratio_sql, weight_sql, with_ctes,
)
from quotaline.sources import lake


def _quarter_bounds(start: dt.date) -> tuple[dt.date, dt.date]:
    following = dt.date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
    return start, following - dt.timedelta(days=1)


def build_quarter(silver: inputs.Silver, start: dt.date, latest: dt.date) -> DataFrame:
    """Store the five reporting tables of the quarter from ``start`` and return its headline figures.

    They go to a database of their own, such as ``gold_2025_q1``, so building
    one quarter replaces only its tables.  Open deals are those of ``latest``,
    the last snapshot week of the quarter.
    """
    period = _quarter_bounds(start)
    next_period = _quarter_bounds(period[1] + dt.timedelta(days=1))
    number = (start.month + 2) // 3
    layer = f"gold_{start.year}_q{number}"
    booked = lake.replace_table(bookings.period_bookings(silver.deals, silver.owners, period), layer, "period_bookings")
    totals = bookings.bookings_total(booked).first()
    won, lost = (F.lit(totals[c]).cast("decimal(38,9)") for c in ("total_won_revenue", "total_lost_revenue"))

    book = openbook.open_book_deals(silver.snap, silver.deals, silver.owners, latest)
    scored = openbook.score_open_book(book, as_of=latest, next_period=next_period)
    per_deal = openbook.score_open_book(openbook.open_book_deals(silver.snap, silver.deals, None, latest), as_of=latest)
    stored = lake.replace_tables(
        {
            "open_book_coverage": (openbook.open_book_coverage(book), {}),
            "weighted_forecast": (openbook.weighted_forecast(scored, totals["total_won_revenue"]), {}),
            "open_book_by_category": (openbook.open_book_by_category(scored), {}),
            "open_book_by_rep": (openbook.open_book_by_rep(per_deal, silver.owners), {}),
        },
        layer,
    )
    return stored["weighted_forecast"].select(
        F.lit(f"{start.year} Q{number}").alias("quarter"),
        won.alias("won_revenue"),
        lost.alias("lost_revenue"),
        F.col("total_pipeline").alias("open_amount"),
        F.col("weighted_forecast").alias("weighted_amount"),
        F.col("next_period_pipeline").alias("next_quarter_amount"),
        F.col("pipeline_coverage_ratio").alias("coverage_ratio"),
    )


def quarterly_backfill(
    spark: SparkSession, data_dir: str, last_week=config.LATEST, quarters: list[dt.date] | None = None
) -> DataFrame:
    """Build the reporting tables of every calendar quarter with snapshots up to ``last_week``.

    ``quarters`` (first days) limits the run to some of them; the tables of the
    others stay as they are.  Returns bookings and open book per quarter built.
    """
    silver = inputs.silver(spark, data_dir)
    weeks = (
        silver.snap.filter(F.col("snapshot_date") <= F.lit(last_week))
        .groupBy(F.trunc("snapshot_date", "quarter").alias("start"))
        .agg(F.max("snapshot_date").alias("latest"))
    )
    # One row per calendar quarter.
    found = [r for r in weeks.orderBy("start").collect() if quarters is None or r.start in quarters]
    if not found:
        raise ValueError("no snapshots in the quarters asked for")
    return reduce(DataFrame.unionByName, [build_quarter(silver, r.start, r.latest) for r in found])


_NEXT = "close_date >= q + INTERVAL 3 MONTH AND close_date < q + INTERVAL 6 MONTH"

QUARTERLY_BACKFILL_SQL = with_ctes(STG_SNAPSHOT, STG_DEALS, STG_OWNERS) + f"""
, quarters AS (SELECT CAST(date_trunc('quarter', snapshot_date) AS DATE) AS q, max(snapshot_date) AS latest
               FROM stg_deals_snapshot WHERE snapshot_date <= DATE '2025-06-09' GROUP BY 1)
, booked AS (SELECT q, sum(CASE WHEN is_won THEN deal_amount ELSE 0 END) AS won,
                    sum(CASE WHEN is_lost THEN deal_amount ELSE 0 END) AS lost
             FROM quarters JOIN stg_deals_meta d ON d.close_date >= q AND d.close_date < q + INTERVAL 3 MONTH
             LEFT JOIN stg_owners o ON d.owner_id = o.owner_id GROUP BY q)
, book AS (SELECT q, s.amount, s.close_date, round(s.amount * {weight_sql('s.forecast_category')}, 0) AS weighted
           FROM quarters JOIN stg_deals_snapshot s ON s.snapshot_date = latest AND s.is_open
           LEFT JOIN stg_deals_meta d ON s.deal_id = d.deal_id LEFT JOIN stg_owners o ON s.owner_id = o.owner_id)
, totals AS (SELECT q, sum(amount) AS amount, sum(weighted) AS weighted,
                    sum(CASE WHEN {_NEXT} THEN amount ELSE 0 END) AS due_next FROM book GROUP BY q)
SELECT year(q) || ' Q' || quarter(q) AS quarter, won AS won_revenue, lost AS lost_revenue, amount AS open_amount,
  weighted AS weighted_amount, due_next AS next_quarter_amount, {ratio_sql('amount', 'won', 1, 1)} AS coverage_ratio
FROM quarters LEFT JOIN booked USING (q) LEFT JOIN totals USING (q)"""
