"""Bookings, sales cycle, quota and deal-mix queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import bookings as ops
from quotaline.operators import history, scorecards
from quotaline.plans import inputs
from quotaline.sources import lake
from quotaline.plans.sql_common import (
    CURRENT, OWNERS_CURRENT, STG_DEALS, STG_OWNERS, MERGED, OPEN_LIST, ratio_sql, weight_sql, with_ctes,
)

GOLD = "gold"


def _bookings(spark, data_dir, period=config.PERIOD):
    s = inputs.silver(spark, data_dir)
    return ops.period_bookings(s.deals, s.owners, period)


def period_bookings(spark: SparkSession, data_dir: str, period=config.PERIOD) -> DataFrame:
    """Every deal closing in the period, won, lost or open, with its rep; replaces gold.period_bookings."""
    return lake.replace_table(_bookings(spark, data_dir, period), GOLD, "period_bookings")


def bookings_by_rep(spark: SparkSession, data_dir: str, period=config.PERIOD) -> DataFrame:
    s = inputs.silver(spark, data_dir)
    return ops.bookings_by_rep(s.deals, s.owners, period)


def bookings_by_market(spark: SparkSession, data_dir: str, period=config.PERIOD) -> DataFrame:
    return ops.bookings_by_market(_bookings(spark, data_dir, period))


def bookings_total(spark: SparkSession, data_dir: str, period=config.PERIOD) -> DataFrame:
    return ops.bookings_total(_bookings(spark, data_dir, period))


def target_attainment(spark: SparkSession, data_dir: str, target=config.BOOKINGS_TARGET,
                      period=config.PERIOD) -> DataFrame:
    return ops.target_attainment(_bookings(spark, data_dir, period), target)


def sales_cycle_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to close, size and win rate of closed deals per segment and type; replaces the gold table."""
    s = inputs.silver(spark, data_dir)
    stored = lake.replace_table(ops.sales_cycle_by_segment(s.deals, s.owners), GOLD, "sales_cycle_by_segment")
    return stored.orderBy(stored["avg_days_to_close"].desc_nulls_last(), "sales_segment", "deal_type")


def sales_cycle_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.silver(spark, data_dir)
    return ops.sales_cycle_by_market(s.deals, s.owners)


def quarterly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quarterly_bookings(inputs.current_deals(spark, data_dir))


def bookings_vs_targets(spark: SparkSession, data_dir: str, max_target=config.MAX_TARGET) -> DataFrame:
    return ops.bookings_vs_targets(
        inputs.current_deals(spark, data_dir), inputs.raw(spark, data_dir).targets, max_target
    )


def top_reps_by_bookings(spark: SparkSession, data_dir: str, period=config.PERIOD, k: int = 10) -> DataFrame:
    return ops.top_reps_by_bookings(inputs.current_deals(spark, data_dir), period, k)


def rolling_bookings(spark: SparkSession, data_dir: str, first_week=dt.date(2024, 1, 1),
                     last_week=config.LATEST) -> DataFrame:
    return ops.rolling_bookings(inputs.current_deals(spark, data_dir), first_week, last_week)


def new_deal_creation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.new_deal_creation_trend(inputs.current_deals(spark, data_dir))


def bookings_rollup(spark: SparkSession, data_dir: str, period=config.PERIOD) -> DataFrame:
    return ops.bookings_rollup(inputs.current_deals(spark, data_dir), period)


def deal_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.deal_size_bands(inputs.current_deals(spark, data_dir))


def tenure_band_performance(spark: SparkSession, data_dir: str, as_of=config.AS_OF) -> DataFrame:
    return ops.tenure_band_performance(
        inputs.current_deals(spark, data_dir), inputs.current_owners(spark, data_dir), as_of
    )


def win_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.win_rate_cube(inputs.current_deals(spark, data_dir))


def target_growth_anomalies(spark: SparkSession, data_dir: str, max_growth: float = 2.0) -> DataFrame:
    return ops.target_growth_anomalies(inputs.raw(spark, data_dir).targets, max_growth)


def sales_cycle_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sales_cycle_percentiles(inputs.current_deals(spark, data_dir, "deal_type"))


def quota_coverage_by_rep(spark: SparkSession, data_dir: str, year: int = 2025, quarter: int = 2,
                          bounds=config.NEXT_PERIOD, latest=config.LATEST) -> DataFrame:
    return scorecards.quota_coverage_by_rep(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir),
        inputs.raw(spark, data_dir).targets, year, quarter, bounds, latest,
    )


def forecast_accuracy(spark: SparkSession, data_dir: str, call_date=dt.date(2024, 12, 30),
                      period=config.PERIOD) -> DataFrame:
    return scorecards.forecast_accuracy(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir), call_date, period
    )


def rep_scorecard(spark: SparkSession, data_dir: str, period=config.PERIOD, latest=config.LATEST,
                  as_of=config.AS_OF) -> DataFrame:
    return scorecards.rep_scorecard(
        inputs.current_owners(spark, data_dir), inputs.current_deals(spark, data_dir),
        inputs.merged_snapshots(spark, data_dir), period, latest, as_of,
    )


def manager_rollup(spark: SparkSession, data_dir: str, period=config.PERIOD, latest=config.LATEST) -> DataFrame:
    return scorecards.manager_rollup(
        inputs.current_owners(spark, data_dir), inputs.current_deals(spark, data_dir),
        inputs.merged_snapshots(spark, data_dir), period, latest,
    )


# ------------------------------------------------------------------------
# SQL statements of the results with default parameters (DuckDB dialect).


_BOOKINGS_CTE = """bookings AS (
  SELECT d.deal_id, d.owner_id, d.deal_stage, d.deal_amount, d.account_industry, d.account_region,
         d.account_size, d.deal_source, d.deal_type, d.close_date, d.is_won, d.is_lost, d.is_open,
         d.deal_age_days, o.owner_name, o.sales_segment, o.is_active AS rep_is_active
  FROM stg_deals_meta d LEFT JOIN stg_owners o ON d.owner_id = o.owner_id
  WHERE d.close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')"""

_WON_LOST = """count(*) FILTER (WHERE is_won) AS deals_won, count(*) FILTER (WHERE is_lost) AS deals_lost,
  CAST(sum(CASE WHEN is_won THEN deal_amount ELSE 0 END) AS DECIMAL(38,9)) AS won_revenue,
  CAST(sum(CASE WHEN is_lost THEN deal_amount ELSE 0 END) AS DECIMAL(38,9)) AS lost_revenue"""

PERIOD_BOOKINGS_SQL = with_ctes(STG_DEALS, STG_OWNERS, _BOOKINGS_CTE) + "SELECT * FROM bookings"

BOOKINGS_BY_REP_SQL = with_ctes(STG_DEALS, STG_OWNERS, _BOOKINGS_CTE) + f"""
SELECT owner_id, owner_name, sales_segment, rep_is_active, {_WON_LOST},
       round(avg(deal_age_days), 0) AS avg_deal_age_days
FROM bookings GROUP BY ALL"""

BOOKINGS_BY_MARKET_SQL = with_ctes(STG_DEALS, STG_OWNERS, _BOOKINGS_CTE) + f"""
SELECT account_industry, account_region, {_WON_LOST} FROM bookings GROUP BY ALL"""

BOOKINGS_TOTAL_SQL = with_ctes(STG_DEALS, STG_OWNERS, _BOOKINGS_CTE) + """
SELECT count(*) FILTER (WHERE is_won) AS total_deals_won, count(*) FILTER (WHERE is_lost) AS total_deals_lost,
  CAST(sum(CASE WHEN is_won THEN deal_amount ELSE 0 END) AS DECIMAL(38,9)) AS total_won_revenue,
  CAST(sum(CASE WHEN is_lost THEN deal_amount ELSE 0 END) AS DECIMAL(38,9)) AS total_lost_revenue,
  CAST(sum(deal_amount) AS DECIMAL(38,9)) AS total_pipeline_revenue
FROM bookings"""

TARGET_ATTAINMENT_SQL = with_ctes(STG_DEALS, STG_OWNERS, _BOOKINGS_CTE) + f"""
SELECT w AS won_revenue, 1160000::DECIMAL(38,9) AS target_amount, 1160000 - w AS gap,
       {ratio_sql('1160000 - w', '1160000')} AS miss_pct
FROM (SELECT coalesce(sum(deal_amount) FILTER (WHERE is_won), 0)::DECIMAL(38,9) AS w FROM bookings)"""

_CLOSED_CTE = """closed AS (
  SELECT d.*, o.owner_name, o.sales_segment, o.is_active AS rep_is_active
  FROM stg_deals_meta d LEFT JOIN stg_owners o ON d.owner_id = o.owner_id
  WHERE d.deal_stage IN ('Closed Won', 'Closed Lost') AND d.deal_age_days > 0)"""

SALES_CYCLE_BY_SEGMENT_SQL = with_ctes(STG_DEALS, STG_OWNERS, _CLOSED_CTE) + f"""
SELECT sales_segment, deal_type, count(DISTINCT deal_id) AS total_deals,
  count(*) FILTER (WHERE is_won) AS deals_won, count(*) FILTER (WHERE is_lost) AS deals_lost,
  round(avg(deal_age_days), 0) AS avg_days_to_close, min(deal_age_days) AS min_days_to_close,
  max(deal_age_days) AS max_days_to_close,
  round(avg(deal_age_days) FILTER (WHERE is_won), 0) AS avg_days_won_deals,
  round(avg(deal_age_days) FILTER (WHERE is_lost), 0) AS avg_days_lost_deals,
  CAST({ratio_sql('sum(deal_amount)', 'count(deal_amount)', 1, 0)} AS DECIMAL(38,0)) AS avg_deal_size,
  {ratio_sql('count(*) FILTER (WHERE is_won)', 'count(DISTINCT deal_id)')} AS win_rate_pct
FROM closed GROUP BY ALL"""

SALES_CYCLE_BY_MARKET_SQL = with_ctes(STG_DEALS, STG_OWNERS, _CLOSED_CTE) + f"""
SELECT account_industry, account_region, count(DISTINCT deal_id) AS total_deals,
  count(*) FILTER (WHERE is_won) AS deals_won, count(*) FILTER (WHERE is_lost) AS deals_lost,
  round(avg(deal_age_days), 0) AS avg_days_to_close,
  CAST({ratio_sql('sum(deal_amount)', 'count(deal_amount)', 1, 0)} AS DECIMAL(38,0)) AS avg_deal_size,
  {ratio_sql('count(*) FILTER (WHERE is_won)', 'count(DISTINCT deal_id)')} AS win_rate_pct
FROM closed GROUP BY ALL"""

QUARTERLY_BOOKINGS_SQL = with_ctes(CURRENT) + """
SELECT CAST(year(close_date) AS INT) AS close_year, CAST(quarter(close_date) AS INT) AS close_quarter, owner_id,
  count(*) FILTER (WHERE deal_stage = 'Closed Won') AS deals_won,
  count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS deals_lost,
  CAST(coalesce(sum(deal_amount) FILTER (WHERE deal_stage = 'Closed Won'), 0) AS DECIMAL(38,2)) AS won_revenue,
  CAST(coalesce(sum(deal_amount) FILTER (WHERE deal_stage = 'Closed Lost'), 0) AS DECIMAL(38,2)) AS lost_revenue
FROM cur WHERE deal_stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL
GROUP BY ALL"""

_REP_QUARTER_TARGETS = """tq AS (
  SELECT owner_id, CAST(split_part(quarter, ' ', 1) AS BIGINT) AS fiscal_year,
         CAST(replace(split_part(quarter, ' ', 2), 'Q', '') AS BIGINT) AS fiscal_quarter,
         max(target_amount) AS target_amount
  FROM targets WHERE owner_id IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL)"""

BOOKINGS_VS_TARGETS_SQL = with_ctes(CURRENT, _REP_QUARTER_TARGETS) + f"""
, won AS (SELECT owner_id, year(close_date) AS y, quarter(close_date) AS q, sum(deal_amount) AS w
          FROM cur WHERE deal_stage = 'Closed Won' AND owner_id IS NOT NULL AND close_date IS NOT NULL
          GROUP BY ALL)
SELECT t.owner_id, t.fiscal_year, t.fiscal_quarter, t.target_amount,
  CAST(coalesce(w.w, 0) AS DECIMAL(38,2)) AS won_revenue,
  {ratio_sql('coalesce(w.w, 0)', 't.target_amount')} AS attainment_pct,
  coalesce(t.target_amount > 1000000, false) AS is_unrealistic_target
FROM tq t LEFT JOIN won w ON t.owner_id = w.owner_id AND t.fiscal_year = w.y AND t.fiscal_quarter = w.q"""

TOP_REPS_BY_BOOKINGS_SQL = with_ctes(CURRENT) + """
SELECT CAST(row_number() OVER (ORDER BY won_revenue DESC, owner_id) AS INT) AS rank, owner_id, won_revenue, deals_won
FROM (SELECT owner_id, CAST(sum(coalesce(deal_amount, 0)) AS DECIMAL(38,2)) AS won_revenue, count(*) AS deals_won
      FROM cur WHERE deal_stage = 'Closed Won' AND owner_id IS NOT NULL
        AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
      GROUP BY owner_id)
ORDER BY won_revenue DESC, owner_id LIMIT 10"""

ROLLING_BOOKINGS_SQL = with_ctes(CURRENT) + """
, weeks AS (SELECT CAST(w AS DATE) AS week_start FROM generate_series(DATE '2024-01-01', DATE '2025-06-09', INTERVAL 7 DAY) t(w))
, won AS (SELECT CAST(date_trunc('week', close_date) AS DATE) AS week_start, sum(deal_amount) AS rev, count(*) AS n
          FROM cur WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-15'
          GROUP BY 1)
SELECT week_start, CAST(coalesce(rev, 0) AS DECIMAL(38,2)) AS won_revenue, CAST(coalesce(n, 0) AS BIGINT) AS deals_won,
  CAST(sum(coalesce(rev, 0)) OVER (ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS trailing_13w
FROM weeks LEFT JOIN won USING (week_start)"""

NEW_DEAL_CREATION_TREND_SQL = with_ctes(CURRENT) + """
SELECT CAST(date_trunc('week', created_date) AS DATE) AS week_start, deal_source, count(*) AS deals_created,
  CAST(coalesce(sum(deal_amount), 0) AS DECIMAL(38,2)) AS amount_created
FROM cur WHERE created_date IS NOT NULL GROUP BY ALL"""

BOOKINGS_ROLLUP_SQL = with_ctes(CURRENT) + """
, won AS (SELECT coalesce(account_region, 'Unknown') AS account_region,
                 coalesce(account_industry, 'Unknown') AS account_industry, deal_amount
          FROM cur WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
SELECT 'detail' AS rollup_level, account_region, account_industry, count(*) AS deals_won,
       CAST(coalesce(sum(deal_amount), 0) AS DECIMAL(38,2)) AS won_revenue FROM won GROUP BY 2, 3
UNION ALL
SELECT 'region', account_region, NULL, count(*), CAST(coalesce(sum(deal_amount), 0) AS DECIMAL(38,2)) FROM won GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(coalesce(sum(deal_amount), 0) AS DECIMAL(38,2)) FROM won"""

DEAL_SIZE_BANDS_SQL = with_ctes(CURRENT) + f"""
SELECT size_band, count(*) AS closed_deals, count(*) FILTER (WHERE won) AS won_deals,
  {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)')} AS win_rate_pct,
  CAST(coalesce(sum(deal_amount) FILTER (WHERE won), 0) AS DECIMAL(38,2)) AS won_revenue
FROM (SELECT deal_amount, deal_stage = 'Closed Won' AS won,
        CASE WHEN deal_amount >= 500000 THEN '500k_plus' WHEN deal_amount >= 100000 THEN '100k_500k'
             WHEN deal_amount >= 50000 THEN '50k_100k' WHEN deal_amount >= 10000 THEN '10k_50k'
             ELSE 'under_10k' END AS size_band
      FROM cur WHERE deal_stage IN ('Closed Won', 'Closed Lost') AND deal_amount IS NOT NULL)
GROUP BY size_band"""

TENURE_BAND_PERFORMANCE_SQL = with_ctes(CURRENT, OWNERS_CURRENT) + f"""
SELECT tenure_band, count(DISTINCT owner_id) AS reps, count(*) AS closed_deals,
  count(*) FILTER (WHERE won) AS won_deals, {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)')} AS win_rate_pct
FROM (SELECT c.owner_id, c.deal_stage = 'Closed Won' AS won,
        CASE WHEN t IS NULL OR t < 0 THEN 'unknown' WHEN t >= 1460 THEN '4y_plus' WHEN t >= 730 THEN '2y_4y'
             WHEN t >= 365 THEN '1y_2y' ELSE 'under_1y' END AS tenure_band
      FROM cur c JOIN (SELECT owner_id, date_diff('day', role_start_date, coalesce(role_end_date, DATE '2025-06-09')) AS t
                       FROM oc) o ON c.owner_id = o.owner_id
      WHERE c.deal_stage IN ('Closed Won', 'Closed Lost'))
GROUP BY tenure_band"""

WIN_RATE_CUBE_SQL = with_ctes(CURRENT) + f"""
SELECT account_industry, account_region, account_size, deal_source, count(*) AS closed_deals,
  count(*) FILTER (WHERE won) AS won_deals, {ratio_sql('count(*) FILTER (WHERE won)', 'count(*)')} AS win_rate_pct
FROM (SELECT coalesce(account_industry, 'Unknown') AS account_industry, coalesce(account_region, 'Unknown') AS account_region,
             coalesce(account_size, 'Unknown') AS account_size, coalesce(deal_source, 'Unknown') AS deal_source,
             deal_stage = 'Closed Won' AS won
      FROM cur WHERE deal_stage IN ('Closed Won', 'Closed Lost'))
GROUP BY CUBE (account_industry, account_region, account_size, deal_source)"""

TARGET_GROWTH_ANOMALIES_SQL = with_ctes(_REP_QUARTER_TARGETS.replace("quarter IS NOT NULL", "quarter IS NOT NULL AND target_amount IS NOT NULL")) + """
SELECT cur_q.owner_id, cur_q.fiscal_year, cur_q.fiscal_quarter, prev.target_amount AS previous_amount,
  cur_q.target_amount, CASE WHEN prev.target_amount <> 0 THEN CAST(cur_q.target_amount AS DOUBLE) / CAST(prev.target_amount AS DOUBLE) END AS growth
FROM tq cur_q JOIN tq prev ON cur_q.owner_id = prev.owner_id
  AND cur_q.fiscal_year * 4 + cur_q.fiscal_quarter = prev.fiscal_year * 4 + prev.fiscal_quarter + 1
WHERE (CASE WHEN prev.target_amount <> 0 THEN CAST(cur_q.target_amount AS DOUBLE) / CAST(prev.target_amount AS DOUBLE) END) > 2.0
   OR cur_q.target_amount > 1000000"""

QUOTA_COVERAGE_BY_REP_SQL = with_ctes(CURRENT, MERGED, _REP_QUARTER_TARGETS) + f"""
, o AS (SELECT owner_id, sum(amount) AS a FROM merged WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST}
          AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1)
, w AS (SELECT owner_id, sum(deal_amount) AS a FROM cur WHERE deal_stage = 'Closed Won'
          AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1)
SELECT t.owner_id, t.target_amount, CAST(coalesce(o.a, 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(coalesce(w.a, 0) AS DECIMAL(38,2)) AS won_amount,
  {ratio_sql('coalesce(o.a, 0) + coalesce(w.a, 0)', 't.target_amount', 1, 2)} AS coverage_ratio
FROM tq t LEFT JOIN o ON t.owner_id = o.owner_id LEFT JOIN w ON t.owner_id = w.owner_id
WHERE t.fiscal_year = 2025 AND t.fiscal_quarter = 2"""

FORECAST_ACCURACY_SQL = with_ctes(CURRENT, MERGED) + f"""
, called AS (SELECT * FROM merged WHERE snapshot_date = DATE '2024-12-30' AND stage IN {OPEN_LIST}
               AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
, won AS (SELECT * FROM cur WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')
, c AS (SELECT owner_id, sum(amount) FILTER (WHERE forecast_category = 'Commit') AS cc,
               sum(amount) FILTER (WHERE forecast_category = 'Best Case') AS cb FROM called GROUP BY 1)
, a AS (SELECT owner_id, sum(deal_amount) AS aw FROM won GROUP BY 1)
, v AS (SELECT k.owner_id, sum(w.deal_amount) AS cv FROM called k JOIN won w ON k.deal_id = w.deal_id
        WHERE k.forecast_category = 'Commit' GROUP BY 1)
SELECT coalesce(c.owner_id, a.owner_id) AS owner_id,
  CAST(coalesce(cc, 0) AS DECIMAL(38,2)) AS called_commit, CAST(coalesce(cb, 0) AS DECIMAL(38,2)) AS called_best_case,
  CAST(coalesce(aw, 0) AS DECIMAL(38,2)) AS actual_won, CAST(coalesce(cv, 0) AS DECIMAL(38,2)) AS commit_converted,
  {ratio_sql('coalesce(aw, 0)', 'coalesce(cc, 0)')} AS accuracy_pct
FROM c FULL JOIN a ON c.owner_id = a.owner_id LEFT JOIN v ON coalesce(c.owner_id, a.owner_id) = v.owner_id
WHERE coalesce(c.owner_id, a.owner_id) IS NOT NULL"""

REP_SCORECARD_SQL = with_ctes(CURRENT, MERGED, OWNERS_CURRENT) + f"""
, d AS (SELECT owner_id,
          count(*) FILTER (WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') AS dw,
          sum(deal_amount) FILTER (WHERE deal_stage = 'Closed Won' AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31') AS rw,
          count(*) FILTER (WHERE deal_stage = 'Closed Won') AS won, count(*) FILTER (WHERE deal_stage = 'Closed Lost') AS lost,
          avg(date_diff('day', created_date, close_date)) FILTER (WHERE deal_stage IN ('Closed Won', 'Closed Lost')
              AND date_diff('day', created_date, close_date) > 0) AS age
        FROM cur WHERE owner_id IS NOT NULL GROUP BY 1)
, b AS (SELECT owner_id, count(*) AS n, sum(amount) AS a FROM merged
        WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST} AND owner_id IS NOT NULL GROUP BY 1)
SELECT oc.owner_id, name, segment, is_active, CAST(coalesce(dw, 0) AS BIGINT) AS deals_won_period,
  CAST(coalesce(rw, 0) AS DECIMAL(38,2)) AS won_revenue_period, {ratio_sql('won', 'won + lost')} AS win_rate_pct,
  round(age, 0) AS avg_days_to_close, CAST(coalesce(n, 0) AS BIGINT) AS open_deals,
  CAST(coalesce(a, 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(date_diff('day', role_start_date, coalesce(role_end_date, DATE '2025-06-09')) AS BIGINT) AS tenure_days
FROM oc LEFT JOIN d ON oc.owner_id = d.owner_id LEFT JOIN b ON oc.owner_id = b.owner_id"""

MANAGER_ROLLUP_SQL = with_ctes(CURRENT, MERGED, OWNERS_CURRENT) + f"""
, b AS (SELECT owner_id, count(*) AS n, sum(amount) AS a FROM merged
        WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST} GROUP BY 1)
, w AS (SELECT owner_id, sum(deal_amount) AS a FROM cur WHERE deal_stage = 'Closed Won'
        AND close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' GROUP BY 1)
SELECT manager, count(*) AS reps, count(*) FILTER (WHERE is_active) AS active_reps,
  CAST(coalesce(sum(b.n), 0) AS BIGINT) AS open_deals, CAST(coalesce(sum(b.a), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(coalesce(sum(w.a), 0) AS DECIMAL(38,2)) AS won_revenue_period
FROM oc LEFT JOIN b ON oc.owner_id = b.owner_id LEFT JOIN w ON oc.owner_id = w.owner_id
GROUP BY manager"""


def segment_quota_coverage(spark: SparkSession, data_dir: str, year: int = 2025, quarter: int = 2,
                           bounds=config.NEXT_PERIOD, latest=config.LATEST) -> DataFrame:
    """Per sales segment, open plus won amount closing in the quarter against the segment's quota."""
    return scorecards.segment_quota_coverage(
        inputs.current_owners(spark, data_dir), inputs.merged_snapshots(spark, data_dir),
        inputs.current_deals(spark, data_dir), inputs.raw(spark, data_dir).targets, year, quarter, bounds, latest,
    )


SEGMENT_QUOTA_COVERAGE_SQL = with_ctes(CURRENT, MERGED, OWNERS_CURRENT, _REP_QUARTER_TARGETS) + f"""
, b AS (SELECT owner_id, sum(amount) AS a, sum(round(amount * {weight_sql('forecast_category')}, 0)) AS wa, count(*) AS n
        FROM merged WHERE snapshot_date = DATE '2025-06-09' AND stage IN {OPEN_LIST}
          AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1)
, w AS (SELECT owner_id, sum(deal_amount) AS a FROM cur WHERE deal_stage = 'Closed Won'
          AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1)
, q AS (SELECT owner_id, target_amount AS quota FROM tq WHERE fiscal_year = 2025 AND fiscal_quarter = 2)
SELECT segment AS sales_segment, count(*) AS reps, count(quota) AS reps_with_quota,
  count(*) FILTER (WHERE quota > 1000000) AS unrealistic_quota_reps,
  CAST(coalesce(sum(b.n), 0) AS BIGINT) AS open_deals, CAST(coalesce(sum(b.a), 0) AS DECIMAL(38,2)) AS open_amount,
  CAST(coalesce(sum(b.wa), 0) AS DECIMAL(38,0)) AS weighted_open_amount,
  CAST(coalesce(sum(w.a), 0) AS DECIMAL(38,2)) AS won_amount, CAST(sum(quota) AS DECIMAL(38,2)) AS quota_amount,
  {ratio_sql('coalesce(sum(b.a), 0) + coalesce(sum(w.a), 0)', 'sum(quota)', 1, 2)} AS coverage_ratio
FROM oc LEFT JOIN b ON oc.owner_id = b.owner_id LEFT JOIN w ON oc.owner_id = w.owner_id
LEFT JOIN q ON oc.owner_id = q.owner_id
GROUP BY segment"""


def quota_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rep-quarters with conflicting quota rows, and how far apart the amounts are."""
    return ops.quota_amendments(inputs.raw(spark, data_dir).targets)


QUOTA_AMENDMENTS_SQL = f"""
SELECT owner_id, CAST(split_part(quarter, ' ', 1) AS BIGINT) AS fiscal_year,
  CAST(replace(split_part(quarter, ' ', 2), 'Q', '') AS BIGINT) AS fiscal_quarter,
  count(*) AS target_rows, count(DISTINCT target_amount) AS distinct_amounts,
  min(target_amount) AS min_amount, max(target_amount) AS max_amount,
  {ratio_sql('max(target_amount) - min(target_amount)', 'min(target_amount)')} AS spread_pct
FROM targets WHERE owner_id IS NOT NULL AND quarter IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT target_amount) > 1"""
