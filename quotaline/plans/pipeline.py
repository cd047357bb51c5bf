"""Open-book and forecast queries over the weekly snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import openbook as ops
from quotaline.operators import outlook, reassignment, restatement
from quotaline.plans import inputs
from quotaline.sources import lake
from quotaline.plans.sql_common import (
    CURRENT, MERGED, OPEN_BOOK, OPEN_LIST, OWNERS_CURRENT, SCORED, STG_DEALS, STG_OWNERS, STG_SNAPSHOT,
    ratio_sql, weight_sql, with_ctes,
)

GOLD = "gold"


def _book(spark, data_dir, latest=config.LATEST):
    s = inputs.silver(spark, data_dir)
    return ops.open_book_deals(s.snap, s.deals, s.owners, latest)


def _scored(spark, data_dir, latest=config.LATEST, as_of=config.AS_OF, next_period=config.NEXT_PERIOD):
    return ops.score_open_book(_book(spark, data_dir, latest), as_of=as_of, next_period=next_period)


def open_book_deals(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """Open deals of the latest snapshot week (``None``: the newest week present) with accounts and reps."""
    return _book(spark, data_dir, latest)


def open_book_scored(spark: SparkSession, data_dir: str, latest=config.LATEST, as_of=config.AS_OF,
                     next_period=config.NEXT_PERIOD) -> DataFrame:
    return _scored(spark, data_dir, latest, as_of, next_period)


def weighted_forecast(spark: SparkSession, data_dir: str, baseline=config.BASELINE, latest=config.LATEST,
                      as_of=config.AS_OF, next_period=config.NEXT_PERIOD) -> DataFrame:
    """One-row summary of the open book; replaces gold.weighted_forecast."""
    scored = _scored(spark, data_dir, latest, as_of, next_period)
    return lake.replace_table(ops.weighted_forecast(scored, baseline), GOLD, "weighted_forecast")


def open_book_by_category(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """Open deals and amounts per forecast category; replaces gold.open_book_by_category."""
    scored = _scored(spark, data_dir, latest)
    stored = lake.replace_table(ops.open_book_by_category(scored), GOLD, "open_book_by_category")
    return ops.open_book_by_category_order(stored)


def open_book_by_rep(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """Open deals and amounts per rep and forecast category; replaces gold.open_book_by_rep."""
    s = inputs.silver(spark, data_dir)
    scored = ops.score_open_book(ops.open_book_deals(s.snap, s.deals, None, latest))
    stored = lake.replace_table(ops.open_book_by_rep(scored, s.owners), GOLD, "open_book_by_rep")
    return stored.orderBy(stored["total_pipeline"].desc_nulls_last(), *ops.REP_KEYS, "forecast_category")


def open_book_coverage(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """One-row totals of the open book per category; replaces gold.open_book_coverage."""
    return lake.replace_table(ops.open_book_coverage(_book(spark, data_dir, latest)), GOLD, "open_book_coverage")


def open_book_deal_sizes(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    return ops.open_book_deal_sizes(_book(spark, data_dir, latest))


def open_book_by_stage(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    return ops.open_book_by_stage(_book(spark, data_dir, latest))


def rep_commit_summary(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    s = inputs.silver(spark, data_dir)
    return ops.rep_commit_summary(ops.open_book_deals(s.snap, s.deals, None, latest), s.owners)


def orphaned_open_deals(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    return ops.orphaned_open_deals(
        inputs.merged_snapshots(spark, data_dir), inputs.current_owners(spark, data_dir), latest
    )


def top_open_deals_per_rep(spark: SparkSession, data_dir: str, latest=config.LATEST, k: int = 5) -> DataFrame:
    return ops.top_open_deals_per_rep(inputs.merged_snapshots(spark, data_dir), latest, k)


def open_book_region_pivot(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    return ops.open_book_region_pivot(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir), latest
    )


def open_amount_quantiles(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    return ops.open_amount_quantiles(inputs.merged_snapshots(spark, data_dir), latest)


def weekly_open_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekly_open_book_history(inputs.merged_snapshots(spark, data_dir))


def weighted_forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weighted_forecast_history(inputs.merged_snapshots(spark, data_dir))


def open_book_waterfall(spark: SparkSession, data_dir: str, start=dt.date(2025, 3, 31),
                        end=config.LATEST) -> DataFrame:
    return ops.open_book_waterfall(inputs.merged_snapshots(spark, data_dir), start, end)


def restated_open_book(spark: SparkSession, data_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per week, how late and corrected snapshot rows changed the open book after it was first reported."""
    return restatement.restated_open_book(inputs.raw(spark, data_dir).deals_snapshot, late_after_days)


def forecast_miss_bridge(spark: SparkSession, data_dir: str, call_date=dt.date(2024, 12, 30),
                         period=config.PERIOD) -> DataFrame:
    """Per market, the steps from the amount called on ``call_date`` to the amount booked in ``period``."""
    return restatement.forecast_miss_bridge(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir), call_date, period
    )


def bookings_range(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """Low, middle and high amount that the latest open book may bring in, per region and in total."""
    return outlook.bookings_range(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir), latest
    )


def reassign_orphaned_deals(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    """A new owner for every open deal whose rep has left or is unknown, spread evenly over its segment's reps."""
    return reassignment.reassign_orphaned_deals(
        orphaned_open_deals(spark, data_dir, latest), inputs.current_deals(spark, data_dir),
        inputs.current_owners(spark, data_dir),
    )


# ------------------------------------------------------------------------
# SQL statements of the results with default parameters (DuckDB dialect).


_BOOK = with_ctes(STG_SNAPSHOT, STG_DEALS, STG_OWNERS, OPEN_BOOK)
_SCORED = with_ctes(STG_SNAPSHOT, STG_DEALS, STG_OWNERS, OPEN_BOOK, SCORED)
_CAT_SUM = "CAST(sum(CASE WHEN forecast_category = '{c}' THEN {x} ELSE 0 END) AS DECIMAL(38,{s}))"

OPEN_BOOK_DEALS_SQL = _BOOK + "SELECT * FROM book"

OPEN_BOOK_SCORED_SQL = _SCORED + "SELECT * FROM scored"

WEIGHTED_FORECAST_SQL = _SCORED + f"""
SELECT count(DISTINCT deal_id) AS total_open_deals, CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline,
  CAST(sum(weighted_amount) AS DECIMAL(38,0)) AS total_weighted_pipeline,
  {_CAT_SUM.format(c='Commit', x='amount', s=9)} AS commit_pipeline,
  {_CAT_SUM.format(c='Best Case', x='amount', s=9)} AS best_case_pipeline,
  {_CAT_SUM.format(c='Pipeline', x='amount', s=9)} AS pipeline_pipeline,
  {_CAT_SUM.format(c='Commit', x='weighted_amount', s=0)} AS commit_weighted,
  {_CAT_SUM.format(c='Best Case', x='weighted_amount', s=0)} AS best_case_weighted,
  {_CAT_SUM.format(c='Pipeline', x='weighted_amount', s=0)} AS pipeline_weighted,
  CAST(sum(CASE WHEN forecast_category IN ('Commit', 'Best Case') THEN amount ELSE 0 END) AS DECIMAL(38,9)) AS realistic_forecast,
  CAST(sum(weighted_amount) AS DECIMAL(38,0)) AS weighted_forecast,
  count(*) FILTER (WHERE close_date_risk = 'Overdue') AS overdue_deals,
  count(*) FILTER (WHERE close_date_risk = 'Closing Soon') AS closing_soon_deals,
  count(*) FILTER (WHERE rep_is_active = false) AS orphaned_deals,
  CAST(sum(CASE WHEN closes_next_period THEN amount ELSE 0 END) AS DECIMAL(38,9)) AS next_period_pipeline,
  CAST(sum(CASE WHEN closes_next_period THEN weighted_amount ELSE 0 END) AS DECIMAL(38,0)) AS next_period_weighted,
  {ratio_sql('sum(amount)', '949347', 1, 1)} AS pipeline_coverage_ratio
FROM scored"""

_AVG = f"CAST({ratio_sql('sum(amount)', 'count(amount)', 1, 0)} AS DECIMAL(38,0))"

OPEN_BOOK_BY_CATEGORY_SQL = _SCORED + f"""
SELECT forecast_category, count(DISTINCT deal_id) AS total_deals, CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline,
  CAST(sum(weighted_amount) AS DECIMAL(38,0)) AS weighted_pipeline, {_AVG} AS avg_deal_size
FROM scored GROUP BY forecast_category"""

OPEN_BOOK_BY_REP_SQL = _SCORED + f"""
SELECT owner_id, owner_name, sales_segment, rep_is_active, forecast_category, count(DISTINCT deal_id) AS total_deals,
  CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline, CAST(sum(weighted_amount) AS DECIMAL(38,0)) AS weighted_pipeline,
  {_AVG} AS avg_deal_size
FROM scored GROUP BY ALL"""

OPEN_BOOK_COVERAGE_SQL = _BOOK + f"""
SELECT count(DISTINCT deal_id) AS total_open_deals, CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline,
  {_CAT_SUM.format(c='Commit', x='amount', s=9)} AS commit_pipeline,
  {_CAT_SUM.format(c='Best Case', x='amount', s=9)} AS best_case_pipeline,
  {_CAT_SUM.format(c='Pipeline', x='amount', s=9)} AS pipeline_pipeline,
  CAST(sum(CASE WHEN forecast_category IN ('Commit', 'Best Case') THEN amount ELSE 0 END) AS DECIMAL(38,9)) AS realistic_forecast
FROM book"""

OPEN_BOOK_DEAL_SIZES_SQL = _BOOK + f"""
SELECT forecast_category, count(DISTINCT deal_id) AS total_deals, CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline,
  {_AVG} AS avg_deal_size, min(amount) AS min_deal_size, max(amount) AS max_deal_size
FROM book GROUP BY forecast_category"""

OPEN_BOOK_BY_STAGE_SQL = _BOOK + """
SELECT stage, count(DISTINCT deal_id) AS total_deals, CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline
FROM book GROUP BY stage"""

REP_COMMIT_SUMMARY_SQL = _BOOK + f"""
SELECT owner_id, owner_name, sales_segment, rep_is_active, count(DISTINCT deal_id) AS total_deals,
  CAST(sum(amount) AS DECIMAL(38,9)) AS total_pipeline,
  count(*) FILTER (WHERE forecast_category = 'Commit') AS commit_deals,
  {_CAT_SUM.format(c='Commit', x='amount', s=9)} AS commit_pipeline,
  count(*) FILTER (WHERE forecast_category = 'Best Case') AS best_case_deals,
  {_CAT_SUM.format(c='Best Case', x='amount', s=9)} AS best_case_pipeline
FROM book GROUP BY ALL"""

_LATEST_OPEN = f"lo AS (SELECT * FROM merged WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST})"

ORPHANED_OPEN_DEALS_SQL = with_ctes(MERGED, OWNERS_CURRENT, _LATEST_OPEN) + """
SELECT * FROM (
  SELECT lo.deal_id, lo.owner_id, lo.stage, lo.amount,
    CASE WHEN lo.owner_id IS NULL THEN 'no_owner' WHEN oc.owner_id IS NULL THEN 'unknown_owner'
         WHEN NOT oc.is_active THEN 'departed' END AS reason
  FROM lo LEFT JOIN oc ON lo.owner_id = oc.owner_id)
WHERE reason IS NOT NULL"""

TOP_OPEN_DEALS_PER_REP_SQL = with_ctes(MERGED, _LATEST_OPEN) + """
SELECT owner_id, CAST(rank AS INT) AS rank, deal_id, amount, stage, close_date FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY amount DESC, deal_id) AS rank
  FROM lo WHERE owner_id IS NOT NULL AND amount IS NOT NULL)
WHERE rank <= 5"""

OPEN_BOOK_REGION_PIVOT_SQL = with_ctes(MERGED, CURRENT, _LATEST_OPEN) + """
, j AS (SELECT coalesce(c.account_industry, 'Unknown') AS account_industry, c.account_region AS r, lo.amount
        FROM lo LEFT JOIN cur c ON lo.deal_id = c.deal_id)
SELECT account_industry,
  CAST(coalesce(sum(amount) FILTER (WHERE r = 'North America'), 0) AS DECIMAL(38,2)) AS north_america,
  CAST(coalesce(sum(amount) FILTER (WHERE r = 'EMEA'), 0) AS DECIMAL(38,2)) AS emea,
  CAST(coalesce(sum(amount) FILTER (WHERE r = 'LATAM'), 0) AS DECIMAL(38,2)) AS latam,
  CAST(coalesce(sum(amount) FILTER (WHERE r IS NULL OR r NOT IN ('North America', 'EMEA', 'LATAM')), 0) AS DECIMAL(38,2)) AS other_regions,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total
FROM j GROUP BY account_industry"""

WEEKLY_OPEN_BOOK_HISTORY_SQL = with_ctes(MERGED) + f"""
SELECT snapshot_date, count(*) AS open_deals, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(coalesce(sum(round(amount * {weight_sql('forecast_category')}, 0)), 0) AS DECIMAL(38,0)) AS weighted_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE forecast_category = 'Commit'), 0) AS DECIMAL(38,2)) AS commit_amount,
  CAST(coalesce(sum(amount) FILTER (WHERE forecast_category = 'Best Case'), 0) AS DECIMAL(38,2)) AS best_case_amount
FROM merged WHERE stage IN {OPEN_LIST} GROUP BY snapshot_date"""

WEIGHTED_FORECAST_HISTORY_SQL = with_ctes(MERGED) + f"""
SELECT snapshot_date, count(*) AS open_deals, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_amount,
  CAST(coalesce(sum(round(amount * {weight_sql('forecast_category')}, 0)), 0) AS DECIMAL(38,0)) AS weighted_amount,
  count(*) FILTER (WHERE close_date < snapshot_date) AS overdue_deals,
  count(*) FILTER (WHERE date_diff('day', snapshot_date, close_date) BETWEEN 0 AND 30) AS closing_soon_deals,
  CAST(coalesce(sum(amount) FILTER (WHERE close_date >= date_trunc('quarter', snapshot_date) + INTERVAL 3 MONTH
      AND close_date < date_trunc('quarter', snapshot_date) + INTERVAL 6 MONTH), 0) AS DECIMAL(38,2)) AS next_quarter_amount
FROM merged WHERE stage IN {OPEN_LIST} GROUP BY snapshot_date"""

OPEN_BOOK_WATERFALL_SQL = with_ctes(MERGED) + f"""
, s AS (SELECT deal_id, coalesce(amount, 0) AS a0 FROM merged WHERE snapshot_date = DATE '2025-03-31' AND stage IN {OPEN_LIST})
, e AS (SELECT deal_id, coalesce(amount, 0) AS a1 FROM merged WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST})
, l AS (SELECT deal_id, stage AS end_stage FROM (
          SELECT deal_id, stage, row_number() OVER (PARTITION BY deal_id ORDER BY snapshot_date DESC) AS rn
          FROM merged WHERE snapshot_date <= DATE '2025-06-09') WHERE rn = 1)
, m AS (SELECT CASE WHEN s.deal_id IS NULL THEN 'new' WHEN e.deal_id IS NULL AND l.end_stage = 'Closed Won' THEN 'won'
                    WHEN e.deal_id IS NULL AND l.end_stage = 'Closed Lost' THEN 'lost' WHEN e.deal_id IS NULL THEN 'dropped'
                    WHEN a1 > a0 THEN 'increased' WHEN a1 < a0 THEN 'decreased' ELSE 'unchanged' END AS movement,
               coalesce(a1, 0) - coalesce(a0, 0) AS chg
        FROM s FULL JOIN e ON s.deal_id = e.deal_id LEFT JOIN l ON coalesce(s.deal_id, e.deal_id) = l.deal_id)
SELECT v.movement, count(m.movement) AS deals, CAST(coalesce(sum(chg), 0) AS DECIMAL(38,2)) AS amount_change
FROM (VALUES ('new'), ('won'), ('lost'), ('dropped'), ('increased'), ('decreased'), ('unchanged')) v(movement)
LEFT JOIN m ON v.movement = m.movement GROUP BY v.movement"""


_LOADED_IN_TIME = "date_diff('second', CAST(snapshot_date AS TIMESTAMP), CAST(loaded_at AS TIMESTAMP)) < 3 * 86400"

RESTATED_OPEN_BOOK_SQL = with_ctes(
    MERGED, MERGED.replace("merged AS", "reported AS").replace(
        "WHERE deal_id IS NOT NULL", f"WHERE {_LOADED_IN_TIME} AND deal_id IS NOT NULL")
) + f"""
, n AS (SELECT deal_id, snapshot_date, coalesce(amount, 0) AS a1 FROM merged WHERE stage IN {OPEN_LIST})
, r AS (SELECT deal_id, snapshot_date, coalesce(amount, 0) AS a0 FROM reported WHERE stage IN {OPEN_LIST})
SELECT snapshot_date, coalesce(sum(a0), 0) AS reported_amount, count(*) FILTER (WHERE a0 IS NULL) AS added_deals,
  coalesce(sum(a1) FILTER (WHERE a0 IS NULL), 0) AS added_amount, count(*) FILTER (WHERE a1 IS NULL) AS removed_deals,
  coalesce(sum(a0) FILTER (WHERE a1 IS NULL), 0) AS removed_amount, count(*) FILTER (WHERE a0 <> a1) AS corrected_deals,
  coalesce(sum(a1 - a0), 0) AS corrected_amount, coalesce(sum(a1), 0) AS current_amount
FROM n FULL JOIN r USING (deal_id, snapshot_date) GROUP BY snapshot_date"""

FORECAST_MISS_BRIDGE_SQL = with_ctes(MERGED, CURRENT) + f"""
, week AS (SELECT deal_id, coalesce(amount, 0) AS a0,
             coalesce(forecast_category IN ('Commit', 'Best Case')
               AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31', false) AS called
           FROM merged WHERE snapshot_date = DATE '2024-12-30' AND stage IN {OPEN_LIST})
, won AS (SELECT deal_id, coalesce(deal_amount, 0) AS a1 FROM cur
          WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
, steps AS (
  SELECT deal_id, 'called' AS step, a0 AS amount FROM week WHERE called
  UNION ALL SELECT deal_id, 'repriced', a1 - a0 FROM week JOIN won USING (deal_id) WHERE called AND a1 <> a0
  UNION ALL SELECT w.deal_id, CASE WHEN c.deal_stage = 'Closed Lost' THEN 'lost' ELSE 'slipped' END, -a0
    FROM week w LEFT JOIN cur c USING (deal_id) WHERE called AND w.deal_id NOT IN (SELECT deal_id FROM won)
  UNION ALL SELECT deal_id, CASE WHEN called IS NULL THEN 'new' ELSE 'not_called' END, a1
    FROM won LEFT JOIN week USING (deal_id) WHERE called IS NOT TRUE)
SELECT coalesce(account_industry, 'Unknown') AS account_industry, coalesce(account_region, 'Unknown') AS account_region,
  step, count(*) AS deals, sum(amount) AS amount
FROM steps LEFT JOIN cur USING (deal_id) GROUP BY ALL"""
