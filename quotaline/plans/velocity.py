"""Stage velocity, funnel and per-deal history queries over the weekly snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import history as ops
from quotaline.operators import stays
from quotaline.plans import inputs
from quotaline.plans.history_store import refresh_history
from quotaline.sources import lake
from quotaline.plans.sql_common import CURRENT, MERGED, OPEN_LIST, OWNERS_CURRENT, STG_SNAPSHOT, ratio_sql, with_ctes

GOLD = "gold"


def _snap(spark, data_dir):
    return inputs.silver(spark, data_dir).snap


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_durations(_snap(spark, data_dir))


def stage_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_first_seen(_snap(spark, data_dir))


def deal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks spent per open stage; replaces gold.deal_velocity."""
    stored = lake.replace_table(ops.deal_velocity(ops.stage_durations(_snap(spark, data_dir))), GOLD, "deal_velocity")
    return stored.orderBy(stored["avg_weeks_in_stage"].desc_nulls_last(), "stage")


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion between adjacent funnel stages; replaces gold.funnel_conversion."""
    df = ops.funnel_conversion(ops.stage_first_seen(_snap(spark, data_dir)))
    return lake.replace_table(df, GOLD, "funnel_conversion")


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_transitions(inputs.merged_snapshots(spark, data_dir))


def stage_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_regressions(inputs.merged_snapshots(spark, data_dir))


def stage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_runs(inputs.merged_snapshots(spark, data_dir))


def stalled_deals(spark: SparkSession, data_dir: str, latest=config.LATEST, min_weeks: int = 8) -> DataFrame:
    return ops.stalled_deals(inputs.merged_snapshots(spark, data_dir), latest, min_weeks)


def cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_funnel(inputs.current_deals(spark, data_dir), inputs.merged_snapshots(spark, data_dir))


def deal_stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.deal_stage_paths(inputs.merged_snapshots(spark, data_dir))


def close_date_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.close_date_slippage(inputs.merged_snapshots(spark, data_dir))


def amount_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.amount_change_history(inputs.merged_snapshots(spark, data_dir))


def category_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_downgrades(inputs.merged_snapshots(spark, data_dir))


def owner_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.owner_reassignments(inputs.merged_snapshots(spark, data_dir))


def as_of_deal_state(spark: SparkSession, data_dir: str, as_of_date=dt.date(2025, 3, 31)) -> DataFrame:
    return ops.as_of_deal_state(inputs.merged_snapshots(spark, data_dir), as_of_date)


def deal_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-only deal history; changed weeks are merged into the stored table (see ``plans.history_store``)."""
    return refresh_history(inputs.merged_snapshots(spark, data_dir), f"deal_history_{lake.source_tag(data_dir)}")


def late_arrival_report(spark: SparkSession, data_dir: str, late_after_days: int = 2) -> DataFrame:
    return ops.snapshot_weeks_late(inputs.raw(spark, data_dir).deals_snapshot, late_after_days)


def approx_distinct_deals_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct_per_week(inputs.raw(spark, data_dir).deals_snapshot)


def stage_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open stage, the share of deals still there after each number of weeks."""
    return stays.stage_survival(inputs.merged_snapshots(spark, data_dir))


def stall_drivers(spark: SparkSession, data_dir: str, min_weeks: int = 8) -> DataFrame:
    """Which account, source and rep attributes go with unusually many long stays in a stage."""
    return stays.stall_drivers(
        inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir, "deal_type"),
        inputs.current_owners(spark, data_dir), min_weeks,
    )


# ------------------------------------------------------------------------
# SQL statements of the results with default parameters (DuckDB dialect).


_DURATIONS = """durations AS (
  SELECT deal_id, owner_id, stage, count(*) AS weeks_in_stage, min(snapshot_date) AS stage_entry_date,
         max(snapshot_date) AS stage_exit_date
  FROM stg_deals_snapshot GROUP BY ALL)"""

_FIRST_SEEN = """first_seen AS (
  SELECT deal_id, stage, min(snapshot_date) AS first_seen_date FROM stg_deals_snapshot GROUP BY ALL)"""

STAGE_DURATIONS_SQL = with_ctes(STG_SNAPSHOT, _DURATIONS) + "SELECT * FROM durations"

STAGE_FIRST_SEEN_SQL = with_ctes(STG_SNAPSHOT, _FIRST_SEEN) + "SELECT * FROM first_seen"

DEAL_VELOCITY_SQL = with_ctes(STG_SNAPSHOT, _DURATIONS) + f"""
SELECT stage, count(DISTINCT deal_id) AS total_deals,
  {ratio_sql('sum(weeks_in_stage)', 'count(weeks_in_stage)', 1, 1)} AS avg_weeks_in_stage,
  max(weeks_in_stage) AS max_weeks_stuck, min(weeks_in_stage) AS min_weeks_in_stage,
  CAST(sum(weeks_in_stage) AS BIGINT) AS total_weeks_spent
FROM durations WHERE stage IS NOT NULL AND stage NOT IN ('Closed Won', 'Closed Lost') GROUP BY stage"""

FUNNEL_CONVERSION_SQL = with_ctes(STG_SNAPSHOT, _FIRST_SEEN) + f"""
, entered AS (SELECT stage, count(DISTINCT deal_id) AS n FROM first_seen GROUP BY stage)
, pairs AS (SELECT * FROM (VALUES ('Prospecting', 'Qualification'), ('Qualification', 'Proposal'),
                                   ('Proposal', 'Negotiation'), ('Negotiation', 'Closed Won')) p(from_stage, to_stage))
SELECT p.from_stage, p.to_stage, a.n AS deals_in, b.n AS deals_out,
  {ratio_sql('b.n', 'a.n')} AS conversion_rate_pct, 100.0 - {ratio_sql('b.n', 'a.n')} AS drop_off_rate_pct
FROM pairs p JOIN entered a ON a.stage = p.from_stage JOIN entered b ON b.stage = p.to_stage"""

_SEQ = "(PARTITION BY deal_id ORDER BY snapshot_date)"

STAGE_TRANSITIONS_SQL = with_ctes(MERGED) + f"""
SELECT from_stage, to_stage, count(*) AS transitions, count(DISTINCT deal_id) AS deals FROM (
  SELECT deal_id, lag(stage) OVER {_SEQ} AS from_stage, stage AS to_stage FROM merged WHERE stage IS NOT NULL)
WHERE from_stage IS NOT NULL AND from_stage <> to_stage GROUP BY ALL"""

_ORDER4 = ("CASE stage WHEN 'Prospecting' THEN 1 WHEN 'Qualification' THEN 2 WHEN 'Proposal' THEN 3 "
           "WHEN 'Negotiation' THEN 4 END")

STAGE_REGRESSIONS_SQL = with_ctes(MERGED) + f"""
SELECT deal_id, count(*) AS regressions, min(snapshot_date) AS first_regression_date FROM (
  SELECT deal_id, snapshot_date, o, lag(o) OVER {_SEQ} AS p FROM (
    SELECT deal_id, snapshot_date, {_ORDER4} AS o FROM merged) WHERE o IS NOT NULL)
WHERE o < p GROUP BY deal_id"""

_RUNS = f"""runs AS (
  SELECT deal_id, min(stage) AS stage, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end, count(*) AS weeks
  FROM (SELECT *, sum(nw) OVER (PARTITION BY deal_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS run
        FROM (SELECT deal_id, snapshot_date, stage,
                     CASE WHEN lag(stage) OVER {_SEQ} = stage THEN 0 ELSE 1 END AS nw
              FROM {{src}} WHERE stage IS NOT NULL))
  GROUP BY deal_id, run)"""

STAGE_RUNS_SQL = with_ctes(MERGED, _RUNS.format(src="merged")) + "SELECT * FROM runs"

STALLED_DEALS_SQL = with_ctes(
    MERGED, "upto AS (SELECT * FROM merged WHERE snapshot_date <= DATE '2025-06-09')", _RUNS.format(src="upto")
) + f"""
SELECT u.deal_id, u.owner_id, u.stage, u.amount, r.run_start, r.weeks AS weeks_in_stage
FROM upto u JOIN runs r ON u.deal_id = r.deal_id AND r.run_end = DATE '2025-06-09'
WHERE u.snapshot_date = DATE '2025-06-09' AND u.stage IN {OPEN_LIST} AND r.weeks >= 8"""

DEAL_STAGE_PATHS_SQL = with_ctes(MERGED, _RUNS.format(src="merged")) + """
SELECT path, count(*) AS deals, count(*) FILTER (WHERE path LIKE '%Closed Won' AND (path = 'Closed Won' OR path LIKE '% > Closed Won')) AS won_deals
FROM (SELECT deal_id, string_agg(stage, ' > ' ORDER BY run_start) AS path FROM runs GROUP BY deal_id)
GROUP BY path"""

COHORT_FUNNEL_SQL = with_ctes(CURRENT, MERGED) + """
, reach AS (SELECT deal_id,
    max(CASE stage WHEN 'Prospecting' THEN 1 WHEN 'Qualification' THEN 2 WHEN 'Proposal' THEN 3
                   WHEN 'Negotiation' THEN 4 WHEN 'Closed Won' THEN 5 END) AS top,
    bool_or(stage = 'Closed Won') AS won, bool_or(stage = 'Closed Lost') AS lost
  FROM merged GROUP BY deal_id)
SELECT CAST(date_trunc('month', c.created_date) AS DATE) AS cohort_month, count(*) AS deals,
  count(*) FILTER (WHERE top >= 2) AS reached_qualification, count(*) FILTER (WHERE top >= 3) AS reached_proposal,
  count(*) FILTER (WHERE top >= 4) AS reached_negotiation, count(*) FILTER (WHERE won) AS won,
  count(*) FILTER (WHERE lost) AS lost
FROM cur c LEFT JOIN reach r ON c.deal_id = r.deal_id WHERE c.created_date IS NOT NULL GROUP BY 1"""

CLOSE_DATE_SLIPPAGE_SQL = with_ctes(MERGED) + f"""
SELECT deal_id, count(*) FILTER (WHERE d > 0) AS pushes, count(*) FILTER (WHERE d < 0) AS pulls,
  CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS days_pushed,
  arg_min(close_date, snapshot_date) AS first_close_date, arg_max(close_date, snapshot_date) AS last_close_date
FROM (SELECT deal_id, snapshot_date, close_date, date_diff('day', lag(close_date) OVER {_SEQ}, close_date) AS d
      FROM merged WHERE stage IN {OPEN_LIST} AND close_date IS NOT NULL)
GROUP BY deal_id HAVING count(*) FILTER (WHERE d > 0) > 0"""

AMOUNT_CHANGE_HISTORY_SQL = with_ctes(MERGED) + f"""
SELECT deal_id, arg_min(amount, snapshot_date) AS first_amount, arg_max(amount, snapshot_date) AS last_amount,
  count(*) FILTER (WHERE amount <> p) AS changes, max(amount) AS max_amount, min(amount) AS min_amount
FROM (SELECT deal_id, snapshot_date, amount, lag(amount) OVER {_SEQ} AS p FROM merged WHERE amount IS NOT NULL)
GROUP BY deal_id"""

CATEGORY_DOWNGRADES_SQL = with_ctes(MERGED) + f"""
SELECT deal_id, snapshot_date, pc AS from_category, forecast_category AS to_category, amount FROM (
  SELECT *, lag(r) OVER {_SEQ} AS pr, lag(forecast_category) OVER {_SEQ} AS pc FROM (
    SELECT deal_id, snapshot_date, forecast_category, amount,
      CASE forecast_category WHEN 'Commit' THEN 3 WHEN 'Best Case' THEN 2 WHEN 'Pipeline' THEN 1 END AS r
    FROM merged) WHERE r IS NOT NULL)
WHERE r < pr"""

OWNER_REASSIGNMENTS_SQL = with_ctes(MERGED) + f"""
SELECT from_owner_id, to_owner_id, count(*) AS reassignments, count(DISTINCT deal_id) AS deals FROM (
  SELECT deal_id, lag(owner_id) OVER {_SEQ} AS from_owner_id, owner_id AS to_owner_id FROM merged WHERE owner_id IS NOT NULL)
WHERE from_owner_id IS NOT NULL AND from_owner_id <> to_owner_id GROUP BY ALL"""

AS_OF_DEAL_STATE_SQL = with_ctes(MERGED) + """
SELECT deal_id, snapshot_date, stage, forecast_category, amount, close_date, owner_id FROM (
  SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY snapshot_date DESC) AS rn
  FROM merged WHERE snapshot_date <= DATE '2025-03-31')
WHERE rn = 1"""

DEAL_HISTORY_SCD2_SQL = with_ctes(MERGED) + f"""
, f AS (SELECT *, CASE WHEN row_number() OVER {_SEQ} = 1 THEN 1
                      WHEN stage IS NOT DISTINCT FROM lag(stage) OVER {_SEQ}
                       AND forecast_category IS NOT DISTINCT FROM lag(forecast_category) OVER {_SEQ}
                       AND amount IS NOT DISTINCT FROM lag(amount) OVER {_SEQ}
                       AND close_date IS NOT DISTINCT FROM lag(close_date) OVER {_SEQ}
                       AND owner_id IS NOT DISTINCT FROM lag(owner_id) OVER {_SEQ} THEN 0 ELSE 1 END AS nw
        FROM merged)
SELECT deal_id, snapshot_date AS valid_from, lead(snapshot_date) OVER {_SEQ} AS valid_to,
  stage, forecast_category, amount, close_date, owner_id, lead(snapshot_date) OVER {_SEQ} IS NULL AS is_current
FROM f WHERE nw = 1"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT snapshot_date, count(*) AS total_rows, count(*) FILTER (WHERE d > 2) AS late_rows,
  CAST(max(d) AS BIGINT) AS max_delay_days, count(*) FILTER (WHERE d > 2) / count(*) AS late_share
FROM (SELECT snapshot_date,
        floor((epoch(loaded_at) - epoch(CAST(snapshot_date AS TIMESTAMP))) / 86400) AS d
      FROM deals_snapshot WHERE snapshot_date IS NOT NULL)
GROUP BY snapshot_date"""


def stage_conversion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks from first Prospecting week to each later stage, per account size."""
    return ops.stage_conversion_time(inputs.merged_snapshots(spark, data_dir), inputs.current_deals(spark, data_dir))


_STAYS = f"""stays AS (
  SELECT * FROM (SELECT *, lead(run_start) OVER (PARTITION BY deal_id ORDER BY run_start) IS NOT NULL AS has_ended FROM runs)
  WHERE stage IN {OPEN_LIST})"""

STAGE_SURVIVAL_SQL = with_ctes(MERGED, _RUNS.format(src="merged"), _STAYS) + """
, lengths AS (SELECT DISTINCT stage, weeks FROM stays)
, risk AS (SELECT l.stage, l.weeks, count(*) AS at_risk, count(*) FILTER (WHERE s.weeks = l.weeks AND has_ended) AS ended
           FROM lengths l JOIN stays s ON s.stage = l.stage AND s.weeks >= l.weeks GROUP BY ALL)
SELECT a.stage, a.weeks, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS share_remaining
FROM risk a JOIN risk b ON a.stage = b.stage AND b.weeks <= a.weeks GROUP BY ALL"""

STALL_DRIVERS_SQL = with_ctes(MERGED, CURRENT, OWNERS_CURRENT, _RUNS.format(src="merged"), _STAYS) + """
, judged AS (SELECT s.stage, s.weeks >= 8 AS stalled, cur.*, CAST(oc.is_active AS VARCHAR) AS rep_is_active
             FROM stays s JOIN cur USING (deal_id) LEFT JOIN oc ON cur.owner_id = oc.owner_id WHERE s.weeks >= 8 OR has_ended)
, long AS (""" + " UNION ALL ".join(
    f"SELECT stage, '{a}' AS attribute, coalesce({a}, 'Unknown') AS value, stalled FROM judged"
    for a in [*stays.ACCOUNT_ATTRIBUTES, "rep_is_active"]
) + """)
, p AS (SELECT stage, avg(CAST(stalled AS INT)) AS p FROM judged GROUP BY stage)
SELECT stage, attribute, value, count(*) AS stays, count(*) FILTER (WHERE stalled) AS stalled,
  avg(CAST(stalled AS INT)) AS stalled_share, CASE WHEN p > 0 THEN avg(CAST(stalled AS INT)) / p END AS lift,
  CASE WHEN p > 0 AND p < 1 THEN round((avg(CAST(stalled AS INT)) - p) / sqrt(p * (1 - p) / count(*)), 2) END AS z_score
FROM long JOIN p USING (stage) GROUP BY stage, attribute, value, p"""
