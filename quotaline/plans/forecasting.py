"""Forecast calibration queries: empirical win rates, calibrated weights and the stage chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import forecasting as ops
from quotaline.operators import next_quarter
from quotaline.plans import inputs
from quotaline.plans.sql_common import CURRENT, MERGED, OPEN_LIST, ratio_sql, with_ctes


def empirical_category_win_rates(spark: SparkSession, data_dir: str, cutoff=dt.date(2025, 3, 31)) -> DataFrame:
    return ops.empirical_category_win_rates(inputs.merged_snapshots(spark, data_dir), cutoff)


def calibrated_forecast(spark: SparkSession, data_dir: str, cutoff=dt.date(2025, 3, 31),
                        latest=config.LATEST) -> DataFrame:
    return ops.calibrated_forecast(inputs.merged_snapshots(spark, data_dir), cutoff, latest)


def markov_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.markov_win_probability(inputs.merged_snapshots(spark, data_dir))


def expected_weeks_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.expected_weeks_to_close(inputs.merged_snapshots(spark, data_dir))


# ------------------------------------------------------------------------
def next_quarter_bookings(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """Predicted bookings of the quarter after each quarter's last week per region, and what was booked."""
    return next_quarter.next_quarter_bookings(inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir), latest)


# SQL statements of the results with default parameters (DuckDB dialect).


_OUTCOME = """outcome AS (
  SELECT deal_id, CASE stage WHEN 'Closed Won' THEN 'won' WHEN 'Closed Lost' THEN 'lost' ELSE 'open' END AS o
  FROM (SELECT deal_id, stage, row_number() OVER (PARTITION BY deal_id ORDER BY snapshot_date DESC) AS rn FROM merged)
  WHERE rn = 1)"""

_RATES = f"""rates AS (
  SELECT forecast_category, count(*) AS observations, count(DISTINCT m.deal_id) AS deals,
    count(*) FILTER (WHERE o = 'won') AS won_obs, count(*) FILTER (WHERE o = 'lost') AS lost_obs,
    CASE WHEN count(*) FILTER (WHERE o IN ('won', 'lost')) > 0 THEN
      count(*) FILTER (WHERE o = 'won') / count(*) FILTER (WHERE o IN ('won', 'lost')) END AS win_rate
  FROM merged m LEFT JOIN outcome USING (deal_id)
  WHERE snapshot_date <= DATE '2025-03-31' AND stage IN {OPEN_LIST}
  GROUP BY forecast_category)"""

EMPIRICAL_CATEGORY_WIN_RATES_SQL = with_ctes(MERGED, _OUTCOME, _RATES) + "SELECT * FROM rates"

CALIBRATED_FORECAST_SQL = with_ctes(MERGED, _OUTCOME, _RATES) + f"""
, book AS (SELECT forecast_category, count(*) AS open_deals, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS open_amount
           FROM merged WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST} GROUP BY 1)
SELECT b.forecast_category, b.open_deals, b.open_amount, coalesce(r.win_rate, 0.1) AS rate,
  CAST(b.open_amount AS DOUBLE) * coalesce(r.win_rate, 0.1) AS calibrated_amount,
  CAST(b.open_amount AS DOUBLE) * CASE b.forecast_category WHEN 'Commit' THEN 0.9 WHEN 'Best Case' THEN 0.5
                                       WHEN 'Pipeline' THEN 0.2 ELSE 0.1 END AS fixed_weight_amount
FROM book b LEFT JOIN rates r ON b.forecast_category IS NOT DISTINCT FROM r.forecast_category"""


def forecast_call_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's Commit, Best Case and Pipeline calls for its quarter against that quarter's bookings."""
    return ops.forecast_call_history(inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir))


FORECAST_CALL_HISTORY_SQL = with_ctes(MERGED, CURRENT) + f"""
, weeks AS (SELECT DISTINCT snapshot_date, CAST(date_trunc('quarter', snapshot_date) AS DATE) AS quarter_start FROM merged)
, calls AS (SELECT snapshot_date, count(*) AS n,
              coalesce(sum(amount) FILTER (WHERE forecast_category = 'Commit'), 0) AS cc,
              coalesce(sum(amount) FILTER (WHERE forecast_category = 'Best Case'), 0) AS cb,
              coalesce(sum(amount) FILTER (WHERE forecast_category = 'Pipeline'), 0) AS cp
            FROM merged WHERE stage IN {OPEN_LIST} AND close_date IS NOT NULL
              AND date_trunc('quarter', close_date) = date_trunc('quarter', snapshot_date)
            GROUP BY 1)
, won AS (SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, sum(deal_amount) AS w
          FROM cur WHERE deal_stage = 'Closed Won' AND close_date IS NOT NULL GROUP BY 1)
SELECT weeks.snapshot_date, weeks.quarter_start, CAST(coalesce(n, 0) AS BIGINT) AS open_deals_in_quarter,
  CAST(coalesce(cc, 0) AS DECIMAL(38,2)) AS called_commit, CAST(coalesce(cb, 0) AS DECIMAL(38,2)) AS called_best_case,
  CAST(coalesce(cp, 0) AS DECIMAL(38,2)) AS called_pipeline, CAST(coalesce(w, 0) AS DECIMAL(38,2)) AS won_in_quarter,
  {ratio_sql('coalesce(w, 0)', 'coalesce(cc, 0)')} AS commit_coverage_pct,
  CAST(coalesce(w, 0) - coalesce(cc, 0) - coalesce(cb, 0) AS DECIMAL(38,2)) AS realistic_gap
FROM weeks LEFT JOIN calls USING (snapshot_date) LEFT JOIN won USING (quarter_start)"""
