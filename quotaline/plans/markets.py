"""What changed in each market, by whom deals were closed and which signs come before a loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaline import config
from quotaline.operators import markets, warning_signs
from quotaline.plans import inputs
from quotaline.plans.sql_common import CURRENT, MERGED, OPEN_LIST, with_ctes


def bookings_change_drivers(spark: SparkSession, data_dir: str, period=config.PERIOD, base_period=markets.BASE_PERIOD) -> DataFrame:
    """Why won revenue rose or fell per market: fewer deals, a lower win rate or smaller deals."""
    return markets.bookings_change_drivers(inputs.current_deals(spark, data_dir), period, base_period)


def bookings_by_role_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won and lost deals per role that the rep held when the deal closed."""
    return markets.bookings_by_role_held(inputs.current_deals(spark, data_dir), inputs.raw(spark, data_dir).owners)


def win_rate_shifts(spark: SparkSession, data_dir: str, penalty: float = 5.0) -> DataFrame:
    """Periods of a steady win rate per market; a higher ``penalty`` reports fewer changes."""
    return markets.win_rate_shifts(inputs.current_deals(spark, data_dir), penalty)


def loss_warning_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Sequences of warning signs and how often deals that showed them were lost."""
    return warning_signs.loss_warning_patterns(inputs.merged_snapshots(spark, data_dir), min_share)


# SQL statements of the results (DuckDB dialect).


_EFFECT = "round(({f}1 - {f}0) * (2 * {g}0 * {h}0 + 2 * {g}1 * {h}1 + {g}0 * {h}1 + {g}1 * {h}0) / 6, 2) AS {name}"

BOOKINGS_CHANGE_DRIVERS_SQL = with_ctes(CURRENT) + f"""
, deals AS (SELECT coalesce(account_industry, 'Unknown') AS account_industry, coalesce(account_region, 'Unknown') AS account_region,
    close_date >= DATE '2025-01-01' AS now, deal_stage = 'Closed Won' AS won, coalesce(deal_amount, 0) AS amount
  FROM cur WHERE deal_stage IN ('Closed Won', 'Closed Lost') AND close_date BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'),
sums AS (SELECT account_industry, account_region,
    count(*) FILTER (NOT now)::DOUBLE AS n0, count(*) FILTER (now)::DOUBLE AS n1,
    count(*) FILTER (NOT now AND won) AS w0, count(*) FILTER (now AND won) AS w1,
    coalesce(sum(amount) FILTER (NOT now AND won), 0) AS a0, coalesce(sum(amount) FILTER (now AND won), 0) AS a1
  FROM deals GROUP BY ALL),
own AS (SELECT *, w0 / nullif(n0, 0) AS q0, w1 / nullif(n1, 0) AS q1,
    a0::DOUBLE / nullif(w0, 0) AS z0, a1::DOUBLE / nullif(w1, 0) AS z1 FROM sums),
f AS (SELECT account_industry, account_region, a0, a1, n0, n1, coalesce(q0, q1, 0) AS r0, coalesce(q1, q0, 0) AS r1,
    coalesce(z0, z1, 0) AS s0, coalesce(z1, z0, 0) AS s1 FROM own)
SELECT account_industry, account_region, a0 AS base_amount, a1 AS amount,
  {_EFFECT.format(f='n', g='r', h='s', name='count_effect')},
  {_EFFECT.format(f='r', g='n', h='s', name='win_rate_effect')},
  {_EFFECT.format(f='s', g='n', h='r', name='deal_size_effect')}
FROM f"""

BOOKINGS_BY_ROLE_HELD_SQL = with_ctes(CURRENT) + """
, held AS (SELECT c.deal_id, c.deal_stage, coalesce(c.deal_amount, 0) AS amount, o.role,
    row_number() OVER (PARTITION BY c.deal_id ORDER BY o.role_start_date DESC NULLS LAST, o.role) AS n
  FROM cur c LEFT JOIN owners o ON o.owner_id = c.owner_id
    AND c.close_date BETWEEN coalesce(o.role_start_date, DATE '0001-01-01') AND coalesce(o.role_end_date, DATE '9999-12-31')
  WHERE c.deal_stage IN ('Closed Won', 'Closed Lost') AND c.close_date IS NOT NULL)
SELECT role, count(*) FILTER (deal_stage = 'Closed Won') AS deals_won, count(*) FILTER (deal_stage = 'Closed Lost') AS deals_lost,
  coalesce(sum(amount) FILTER (deal_stage = 'Closed Won'), 0) AS won_amount,
  coalesce(sum(amount) FILTER (deal_stage = 'Closed Lost'), 0) AS lost_amount
FROM held WHERE n = 1 GROUP BY role"""

_STAGE = "(CASE stage WHEN 'Prospecting' THEN 1 WHEN 'Qualification' THEN 2 WHEN 'Proposal' THEN 3 WHEN 'Negotiation' THEN 4 END)"
_CATEGORY = "(CASE forecast_category WHEN 'Pipeline' THEN 1 WHEN 'Best Case' THEN 2 WHEN 'Commit' THEN 3 END)"

LOSS_WARNING_PATTERNS_SQL = with_ctes(MERGED) + f"""
, closed AS (SELECT deal_id, max({_STAGE}) AS furthest, arg_max(stage, snapshot_date) = 'Closed Lost' AS lost
  FROM (SELECT deal_id, snapshot_date, coalesce(stage, '') AS stage FROM merged) GROUP BY deal_id
  HAVING arg_max(stage, snapshot_date) IN ('Closed Won', 'Closed Lost')),
steps AS (SELECT deal_id, snapshot_date AS d, {_STAGE} < lag({_STAGE}) OVER w AS a, close_date > lag(close_date) OVER w AS b,
    amount < lag(amount) OVER w AS c, {_CATEGORY} < lag({_CATEGORY}) OVER w AS e, owner_id <> lag(owner_id) OVER w AS f
  FROM merged WHERE stage IN {OPEN_LIST} AND deal_id IN (SELECT deal_id FROM closed)
  WINDOW w AS (PARTITION BY deal_id ORDER BY snapshot_date)),
signs AS (SELECT deal_id, d, 'stage_back' AS s FROM steps WHERE a UNION ALL SELECT deal_id, d, 'pushed_out' FROM steps WHERE b
  UNION ALL SELECT deal_id, d, 'amount_cut' FROM steps WHERE c UNION ALL SELECT deal_id, d, 'category_down' FROM steps WHERE e
  UNION ALL SELECT deal_id, d, 'owner_changed' FROM steps WHERE f),
found AS (SELECT DISTINCT deal_id, s AS pattern FROM signs
  UNION SELECT x.deal_id, x.s || ' > ' || y.s FROM signs x JOIN signs y ON x.deal_id = y.deal_id AND x.d < y.d
  UNION SELECT x.deal_id, x.s || ' > ' || y.s || ' > ' || z.s FROM signs x
    JOIN signs y ON x.deal_id = y.deal_id AND x.d < y.d JOIN signs z ON x.deal_id = z.deal_id AND y.d < z.d),
usual AS (SELECT furthest, avg(lost::INT) AS share FROM closed GROUP BY furthest)
SELECT pattern, count(*) AS deals, count(*) FILTER (lost) AS lost_deals, sum(share) AS expected_lost,
  count(*) FILTER (lost) / nullif(sum(share), 0) AS lift
FROM found JOIN closed USING (deal_id) JOIN usual u ON u.furthest IS NOT DISTINCT FROM closed.furthest
GROUP BY pattern HAVING count(*) >= 0.001 * (SELECT count(*) FROM closed)"""
