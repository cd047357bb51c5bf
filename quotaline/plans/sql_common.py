"""Shared pieces of the SQL statements of query results.

Each query module keeps, next to its query functions, plain SQL over the four
exports (registered as views ``owners``, ``deals_meta``, ``deals_snapshot``,
``targets``) that states what the query returns with default parameters.
The statements are written for DuckDB and serve as independent checks of the
DataFrame code.  The helpers here build the fragments several statements
share: canonical spelling, exact ratio rounding and the cleaned, merged and
current views of the exports.
"""

from __future__ import annotations

from quotaline.functions.stages import CATEGORIES, STAGES

STRIP = "trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def canonical_sql(x: str, names) -> str:
    t = STRIP.format(x=x)
    whens = " ".join(f"WHEN '{n.lower()}' THEN '{n}'" for n in names)
    return f"(CASE lower({t}) {whens} ELSE {t} END)"


def canon_stage(x: str) -> str:
    return canonical_sql(x, STAGES)


def canon_category(x: str) -> str:
    return canonical_sql(x, CATEGORIES)


def ratio_sql(n: str, d: str, factor: int = 100, digits: int = 1) -> str:
    """round(n / d * factor, digits), half away from zero on the exact ratio; NULL when d = 0."""
    s = factor * 10**digits
    N = f"CAST(CAST(({n}) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"
    D = f"CAST(CAST(({d}) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT)"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END) * "
        f"CAST((abs({N}) * {2 * s} + abs({D})) // (2 * abs({D})) AS DOUBLE) / {float(10**digits)} END)"
    )


def weight_sql(cat: str) -> str:
    return (
        f"(CASE WHEN {cat} = 'Commit' THEN 0.90 WHEN {cat} = 'Best Case' THEN 0.50 "
        f"WHEN {cat} = 'Pipeline' THEN 0.20 ELSE 0.10 END)::DECIMAL(3,2)"
    )


OPEN_LIST = "('Prospecting', 'Qualification', 'Proposal', 'Negotiation')"

STG_OWNERS = """stg_owners AS (
  SELECT owner_id, name AS owner_name, email AS owner_email, role AS owner_role, manager AS manager_name,
         segment AS sales_segment, role_start_date, role_end_date,
         role_end_date IS NULL AS is_active,
         CAST(date_diff('day', role_start_date, coalesce(role_end_date, DATE '2025-06-09')) AS BIGINT) AS tenure_days
  FROM owners WHERE owner_id IS NOT NULL)"""

STG_DEALS = """stg_deals_meta AS (
  SELECT deal_id, owner_id, deal_stage, forecast_category, record_type, deal_type, deal_order_type,
         coalesce(account_industry, 'Unknown') AS account_industry,
         coalesce(account_region, 'Unknown') AS account_region,
         coalesce(account_size, 'Unknown') AS account_size,
         coalesce(deal_source, 'Unknown') AS deal_source,
         CAST(deal_amount AS DECIMAL(28,9)) AS deal_amount, created_date, close_date,
         CAST(date_diff('day', created_date, close_date) AS BIGINT) AS deal_age_days,
         coalesce(deal_stage = 'Closed Won', false) AS is_won,
         coalesce(deal_stage = 'Closed Lost', false) AS is_lost,
         coalesce(deal_stage NOT IN ('Closed Won', 'Closed Lost'), false) AS is_open,
         coalesce(close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31', false) AS is_in_period
  FROM deals_meta WHERE deal_id IS NOT NULL)"""

STG_SNAPSHOT = """stg_deals_snapshot AS (
  SELECT deal_id, owner_id, snapshot_date, close_date, stage, forecast_category,
         CAST(amount AS DECIMAL(28,9)) AS amount,
         coalesce(stage = 'Closed Won', false) AS is_won,
         coalesce(stage = 'Closed Lost', false) AS is_lost,
         coalesce(stage NOT IN ('Closed Won', 'Closed Lost'), false) AS is_open,
         snapshot_date = DATE '2025-06-09' AS is_latest_snapshot,
         snapshot_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AS is_in_period,
         snapshot_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AS is_in_next_period
  FROM deals_snapshot WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL)"""

MERGED = f"""merged AS (
  SELECT deal_id, snapshot_date, {canon_stage('stage')} AS stage, {canon_category('forecast_category')} AS forecast_category,
         amount, close_date, owner_id, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY deal_id, snapshot_date
          ORDER BY loaded_at DESC, amount DESC NULLS LAST, stage DESC NULLS LAST,
                   forecast_category DESC NULLS LAST, close_date DESC NULLS LAST, owner_id DESC NULLS LAST) AS rn
        FROM deals_snapshot WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL)
  WHERE rn = 1)"""

CURRENT = f"""cur AS (
  SELECT deal_id, owner_id, created_date, close_date, {canon_stage('deal_stage')} AS deal_stage,
         {canon_category('forecast_category')} AS forecast_category, deal_amount, account_industry,
         account_region, account_size, deal_source, record_type, deal_type, deal_order_type, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY deal_id
          ORDER BY exported_at DESC, deal_amount DESC NULLS LAST, close_date DESC NULLS LAST,
                   owner_id DESC NULLS LAST, created_date DESC NULLS LAST, deal_stage DESC NULLS LAST,
                   forecast_category DESC NULLS LAST, account_industry DESC NULLS LAST,
                   account_region DESC NULLS LAST, account_size DESC NULLS LAST, deal_source DESC NULLS LAST,
                   record_type DESC NULLS LAST, deal_type DESC NULLS LAST, deal_order_type DESC NULLS LAST) AS rn
        FROM deals_meta WHERE deal_id IS NOT NULL)
  WHERE rn = 1)"""

OWNERS_CURRENT = """oc AS (
  SELECT owner_id, name, email, role, manager, segment, role_start_date, role_end_date,
         role_end_date IS NULL AS is_active
  FROM (SELECT *, row_number() OVER (PARTITION BY owner_id
          ORDER BY role_start_date DESC NULLS LAST, (role_end_date IS NULL) DESC, role_end_date DESC NULLS LAST,
                   name DESC NULLS LAST, email DESC NULLS LAST, role DESC NULLS LAST, manager DESC NULLS LAST,
                   segment DESC NULLS LAST) AS rn
        FROM owners WHERE owner_id IS NOT NULL)
  WHERE rn = 1)"""

OPEN_BOOK = """book AS (
  SELECT s.deal_id, s.owner_id, s.stage, s.forecast_category, s.amount, s.close_date,
         d.account_industry, d.account_region, d.account_size, d.deal_source, d.deal_type,
         o.owner_name, o.sales_segment, o.is_active AS rep_is_active
  FROM stg_deals_snapshot s
  LEFT JOIN stg_deals_meta d ON s.deal_id = d.deal_id
  LEFT JOIN stg_owners o ON s.owner_id = o.owner_id
  WHERE s.is_latest_snapshot AND s.is_open)"""

SCORED = f"""scored AS (
  SELECT *, {weight_sql('forecast_category')} AS win_probability,
         CAST(round(amount * {weight_sql('forecast_category')}, 0) AS DECIMAL(38,0)) AS weighted_amount,
         CAST(date_diff('day', DATE '2025-06-09', close_date) AS BIGINT) AS days_to_close,
         CASE WHEN date_diff('day', DATE '2025-06-09', close_date) < 0 THEN 'Overdue'
              WHEN date_diff('day', DATE '2025-06-09', close_date) <= 30 THEN 'Closing Soon'
              WHEN date_diff('day', DATE '2025-06-09', close_date) <= 90 THEN 'On Track'
              ELSE 'Future' END AS close_date_risk,
         coalesce(close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30', false) AS closes_next_period
  FROM book)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
