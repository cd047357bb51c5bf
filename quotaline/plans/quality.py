"""Data-quality queries over the raw exports and the built layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaline import config
from quotaline.functions import stages as st
from quotaline.operators import bookings, history, merge, quality
from quotaline.plans import inputs
from quotaline.sources import lake
from quotaline.sources.exports import DECLARED_COLUMNS, EXPORT_NAMES
from quotaline.plans.sql_common import CURRENT, MERGED, OPEN_LIST, STG_DEALS, STG_OWNERS, STG_SNAPSHOT, with_ctes

# Natural key of each raw export.
NATURAL_KEYS = {
    "owners": ["owner_id"],
    "deals_meta": ["deal_id"],
    "deals_snapshot": ["deal_id", "snapshot_date"],
    "targets": ["owner_id", "quarter"],
}

# Documented value lists of the categorical columns.
SEGMENTS = ("SMB", "Mid-Market", "Enterprise", "Strategic")
CATEGORY_VALUES = ("Pipeline", "Best Case", "Commit", "Closed")
INDUSTRIES = ("Tech", "Retail", "Healthcare", "Finance")
REGIONS = ("North America", "EMEA", "LATAM")
SOURCES = ("Inbound", "Outbound", "Referral", "Partner")
ACCEPTED_VALUES = [
    ("owners", "segment", SEGMENTS),
    ("deals_meta", "deal_stage", st.STAGES),
    ("deals_meta", "forecast_category", CATEGORY_VALUES),
    ("deals_meta", "account_industry", INDUSTRIES),
    ("deals_meta", "account_region", REGIONS),
    ("deals_meta", "account_size", SEGMENTS),
    ("deals_meta", "deal_source", SOURCES),
    ("deals_snapshot", "stage", st.STAGES),
    ("deals_snapshot", "forecast_category", CATEGORY_VALUES),
    ("targets", "segment", SEGMENTS),
]

# The fifteen declared column checks: layer, table, column, check.
DECLARED_TESTS = [
    ("bronze", "owners", "owner_id", "not_null"),
    ("bronze", "owners", "owner_id", "unique"),
    ("bronze", "deals_meta", "deal_id", "not_null"),
    ("bronze", "deals_meta", "deal_id", "unique"),
    ("bronze", "deals_meta", "owner_id", "not_null"),
    ("bronze", "deals_snapshot", "deal_id", "not_null"),
    ("bronze", "deals_snapshot", "snapshot_date", "not_null"),
    ("silver", "stg_owners", "owner_id", "not_null"),
    ("silver", "stg_owners", "owner_id", "unique"),
    ("silver", "stg_deals_meta", "deal_id", "not_null"),
    ("silver", "stg_deals_meta", "deal_id", "unique"),
    ("silver", "stg_deals_snapshot", "deal_id", "not_null"),
    ("silver", "stg_targets", "owner_id", "not_null"),
    ("gold", "period_bookings", "deal_id", "not_null"),
    ("gold", "deal_velocity", "stage", "not_null"),
]


def _raw_tables(spark, data_dir) -> dict[str, DataFrame]:
    ex = inputs.raw(spark, data_dir)
    return {n: getattr(ex, n) for n in EXPORT_NAMES}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _raw_tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [quality.check_not_null(df, n) for n, df in tables.items()])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _raw_tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [quality.check_unique(tables[n], n, k) for n, k in NATURAL_KEYS.items()])


def check_freshness(spark: SparkSession, data_dir: str, as_of=config.AS_OF, max_age_days: int = 7) -> DataFrame:
    t = _raw_tables(spark, data_dir)
    checks = [
        quality.check_freshness(t["deals_snapshot"], "deals_snapshot", "snapshot_date", as_of, max_age_days),
        quality.check_freshness(t["deals_snapshot"], "deals_snapshot", "loaded_at", as_of, max_age_days),
        quality.check_freshness(t["deals_meta"], "deals_meta", "exported_at", as_of, max_age_days),
    ]
    return reduce(DataFrame.unionByName, checks)


def run_declared_tests(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Run the fifteen declared checks over ``{(layer, table): DataFrame}``; one row per check."""
    rows = []
    for layer, table, column, check in DECLARED_TESTS:
        df = tables[(layer, table)]
        if check == "not_null":
            r = quality.check_not_null(df, table, [column])
        else:
            col = F.col(column)
            dup = df.filter(col.isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
            r = dup.agg(F.count("*").alias("failures")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit("unique").alias("check_name"), F.col("failures").cast("long").alias("failures"),
                (F.col("failures") == 0).alias("passed"),
            )
        rows.append(r.select(F.lit(layer).alias("layer"), *quality.CHECK_COLUMNS))
    return reduce(DataFrame.unionByName, rows)


def _quarantine_rules(ex) -> list[tuple[str, DataFrame, dict]]:
    c = F.col
    return [
        ("owners", ex.owners, {
            "null_owner_id": c("owner_id").isNull(),
            "start_after_end": c("role_start_date") > c("role_end_date"),
        }),
        ("deals_meta", ex.deals_meta, {
            "null_deal_id": c("deal_id").isNull(),
            "null_owner_id": c("owner_id").isNull(),
            "unknown_stage": quality.unknown_stage(c("deal_stage")),
            "negative_amount": c("deal_amount") < 0,
            "close_before_created": c("close_date") < c("created_date"),
        }),
        ("deals_snapshot", ex.deals_snapshot, {
            "null_deal_id": c("deal_id").isNull(),
            "null_snapshot_date": c("snapshot_date").isNull(),
            "unknown_stage": quality.unknown_stage(c("stage")),
        }),
        ("targets", ex.targets, {
            "null_owner_id": c("owner_id").isNull(),
            "null_quarter": c("quarter").isNull(),
            "null_amount": c("target_amount").isNull(),
        }),
    ]


def quarantine_invalid_rows(spark: SparkSession, data_dir: str, layer: str = "silver", parallelism: int = 4) -> DataFrame:
    """Validate the exports, store failing rows with their reasons and valid rows apart; count per rule.

    Failing rows go to ``<layer>.quarantine_<table>`` (one row per broken rule)
    and the rows breaking no rule to ``<layer>.valid_<table>``, unchanged.  The
    eight tables are written concurrently.
    """
    ex = inputs.raw(spark, data_dir)
    outputs = {}
    counts = []
    for table, df, rules in _quarantine_rules(ex):
        broken = reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules.values()])
        outputs[f"quarantine_{table}"] = (quality.rules_violations(df, table, rules), {})
        outputs[f"valid_{table}"] = (df.filter(~broken), {})
        counts.append(quality.count_rule_failures(df, table, rules))
    lake.replace_tables(outputs, layer, parallelism)
    return reduce(DataFrame.unionByName, counts)


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_tables(spark, data_dir)
    return reduce(
        DataFrame.unionByName, [quality.accepted_values(t[tb], tb, col, vals) for tb, col, vals in ACCEPTED_VALUES]
    )


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_tables(spark, data_dir)
    checks = [
        quality.referential_integrity(t["deals_meta"], "deals_meta", "owner_id", t["owners"], "owners", "owner_id"),
        quality.referential_integrity(t["deals_snapshot"], "deals_snapshot", "owner_id", t["owners"], "owners", "owner_id"),
        quality.referential_integrity(t["deals_snapshot"], "deals_snapshot", "deal_id", t["deals_meta"], "deals_meta", "deal_id"),
        quality.referential_integrity(t["targets"], "targets", "owner_id", t["owners"], "owners", "owner_id"),
    ]
    return reduce(DataFrame.unionByName, checks)


def snapshot_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.snapshot_grain(inputs.raw(spark, data_dir).deals_snapshot)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = inputs.raw(spark, data_dir)
    return quality.duplicate_keys(ex.owners, "owners", "owner_id").unionByName(
        quality.duplicate_keys(ex.deals_meta, "deals_meta", "deal_id")
    )


def meta_snapshot_reconciliation(spark: SparkSession, data_dir: str, latest=config.LATEST) -> DataFrame:
    ex = inputs.raw(spark, data_dir)
    return quality.reconcile_meta_snapshot(
        merge.current_deals(ex.deals_meta), merge.merge_snapshots(ex.deals_snapshot), latest
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _raw_tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [quality.column_profile(df, n) for n, df in t.items()])


# ------------------------------------------------------------------------
# SQL statements of the results with default parameters (DuckDB dialect).



def _not_null_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS check_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS failures, count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {table}"
        for c in columns
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null_sql(t, cols) for t, cols in DECLARED_COLUMNS.items())

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS column_name, 'unique' AS check_name, count(*) AS failures, "
    f"count(*) = 0 AS passed FROM (SELECT {', '.join(k)} FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in k)
    + f" GROUP BY ALL HAVING count(*) > 1)"
    for t, k in NATURAL_KEYS.items()
)

_FRESH = """SELECT '{t}' AS table_name, '{c}' AS column_name, n AS newest_date,
  CAST(date_diff('day', n, DATE '2025-06-09') AS BIGINT) AS age_days,
  coalesce(n IS NOT NULL AND date_diff('day', n, DATE '2025-06-09') <= 7, false) AS passed
FROM (SELECT max(CAST({e} AS DATE)) AS n FROM {t})"""

CHECK_FRESHNESS_SQL = "\nUNION ALL\n".join([
    _FRESH.format(t="deals_snapshot", c="snapshot_date", e="snapshot_date"),
    _FRESH.format(t="deals_snapshot", c="loaded_at", e="timezone('UTC', loaded_at)"),
    _FRESH.format(t="deals_meta", c="exported_at", e="timezone('UTC', exported_at)"),
])

ACCEPTED_VALUES_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE bad) AS failures, "
    f"count(DISTINCT CASE WHEN bad THEN {c} END) AS bad_values, count(*) FILTER (WHERE bad) = 0 AS passed "
    f"FROM (SELECT {c}, {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) AS bad FROM {t})"
    for t, c, vals in ACCEPTED_VALUES
)

_RI = """SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, count(*) AS orphan_rows, count(DISTINCT k) AS orphan_keys,
  count(*) = 0 AS passed
FROM (SELECT {cc} AS k FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL))"""

REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join([
    _RI.format(ct="deals_meta", cc="owner_id", pt="owners", pc="owner_id"),
    _RI.format(ct="deals_snapshot", cc="owner_id", pt="owners", pc="owner_id"),
    _RI.format(ct="deals_snapshot", cc="deal_id", pt="deals_meta", pc="deal_id"),
    _RI.format(ct="targets", cc="owner_id", pt="owners", pc="owner_id"),
])

SNAPSHOT_GRAIN_CHECK_SQL = """
WITH r AS (SELECT deal_id, snapshot_date FROM deals_snapshot WHERE deal_id IS NOT NULL AND snapshot_date IS NOT NULL),
d AS (SELECT deal_id, count(*) AS row_count, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
             count(DISTINCT snapshot_date) AS dates FROM r GROUP BY deal_id),
g AS (SELECT d.deal_id, count(*) AS grid FROM d, generate_series(d.first_date, d.last_date, INTERVAL 7 DAY) s(w)
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.deal_id = d.deal_id AND r.snapshot_date = CAST(s.w AS DATE))
      GROUP BY d.deal_id)
SELECT d.deal_id, d.row_count, d.first_date, d.last_date, d.row_count - d.dates AS repeated_rows,
  coalesce(g.grid, 0) AS missing_weeks
FROM d LEFT JOIN g ON d.deal_id = g.deal_id
WHERE d.row_count - d.dates > 0 OR coalesce(g.grid, 0) > 0"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'owners' AS table_name, owner_id AS key_value, count(*) AS row_count,
  count(DISTINCT (owner_id, name, email, role, manager, segment, role_start_date, role_end_date)) AS versions
FROM owners WHERE owner_id IS NOT NULL GROUP BY owner_id HAVING count(*) > 1
UNION ALL
SELECT 'deals_meta', deal_id, count(*),
  count(DISTINCT (deal_id, owner_id, created_date, close_date, deal_stage, forecast_category, deal_amount,
                  account_industry, account_region, account_size, deal_source, record_type, deal_type,
                  deal_order_type, exported_at))
FROM deals_meta WHERE deal_id IS NOT NULL GROUP BY deal_id HAVING count(*) > 1"""

META_SNAPSHOT_RECONCILIATION_SQL = with_ctes(CURRENT, MERGED) + f"""
, s AS (SELECT * FROM merged WHERE snapshot_date = DATE '2025-06-09')
, j AS (SELECT coalesce(c.deal_id, s.deal_id) AS deal_id,
          CASE WHEN c.deal_id IS NOT NULL AND s.deal_id IS NOT NULL THEN 'both'
               WHEN s.deal_id IS NOT NULL THEN 'snapshot_only'
               WHEN c.deal_stage IN {OPEN_LIST} THEN 'meta_only' END AS presence,
          c.deal_stage IS DISTINCT FROM s.stage AS sd, c.owner_id IS DISTINCT FROM s.owner_id AS od,
          c.deal_amount IS DISTINCT FROM s.amount AS ad, c.close_date IS DISTINCT FROM s.close_date AS cd
        FROM cur c FULL JOIN s ON c.deal_id = s.deal_id)
SELECT deal_id, presence,
  CASE WHEN presence = 'both' THEN sd END AS stage_differs, CASE WHEN presence = 'both' THEN od END AS owner_differs,
  CASE WHEN presence = 'both' THEN ad END AS amount_differs, CASE WHEN presence = 'both' THEN cd END AS close_date_differs
FROM j WHERE (presence = 'both' AND (sd OR od OR ad OR cd)) OR presence IN ('snapshot_only', 'meta_only')"""

_UNKNOWN = ("({c} IS NULL OR lower(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) NOT IN "
            "('prospecting', 'qualification', 'proposal', 'negotiation', 'closed won', 'closed lost'))")

QUARANTINE_INVALID_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS reason, count(*) FILTER (WHERE coalesce({cond}, false)) AS failed_rows FROM {t}"
    for t, r, cond in [
        ("owners", "null_owner_id", "owner_id IS NULL"),
        ("owners", "start_after_end", "role_start_date > role_end_date"),
        ("deals_meta", "null_deal_id", "deal_id IS NULL"),
        ("deals_meta", "null_owner_id", "owner_id IS NULL"),
        ("deals_meta", "unknown_stage", _UNKNOWN.format(c="deal_stage")),
        ("deals_meta", "negative_amount", "deal_amount < 0"),
        ("deals_meta", "close_before_created", "close_date < created_date"),
        ("deals_snapshot", "null_deal_id", "deal_id IS NULL"),
        ("deals_snapshot", "null_snapshot_date", "snapshot_date IS NULL"),
        ("deals_snapshot", "unknown_stage", _UNKNOWN.format(c="stage")),
        ("targets", "null_owner_id", "owner_id IS NULL"),
        ("targets", "null_quarter", "quarter IS NULL"),
        ("targets", "null_amount", "target_amount IS NULL"),
    ]
)

# Relations the declared checks read: bronze tables are the exports themselves.
_CHECKED_RELATIONS = {
    ("bronze", "owners"): "owners",
    ("bronze", "deals_meta"): "deals_meta",
    ("bronze", "deals_snapshot"): "deals_snapshot",
    ("silver", "stg_owners"): "stg_owners",
    ("silver", "stg_deals_meta"): "stg_deals_meta",
    ("silver", "stg_deals_snapshot"): "stg_deals_snapshot",
    ("silver", "stg_targets"): "stg_targets",
    ("gold", "period_bookings"): "period_bookings",
    ("gold", "deal_velocity"): "deal_velocity",
}


def _declared_check_sql(layer: str, table: str, column: str, check: str) -> str:
    rel = _CHECKED_RELATIONS[(layer, table)]
    head = f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name"
    if check == "not_null":
        n = f"count(*) FILTER (WHERE {column} IS NULL)"
        return f"{head}, {n} AS failures, {n} = 0 AS passed FROM {rel}"
    return (f"{head}, count(*) AS failures, count(*) = 0 AS passed "
            f"FROM (SELECT {column} FROM {rel} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")


DATA_TESTS_SQL = with_ctes(
    STG_OWNERS, STG_DEALS, STG_SNAPSHOT,
    "stg_targets AS (SELECT owner_id FROM targets WHERE owner_id IS NOT NULL)",
    """period_bookings AS (SELECT d.deal_id FROM stg_deals_meta d LEFT JOIN stg_owners o ON d.owner_id = o.owner_id
                         WHERE d.close_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31')""",
    """deal_velocity AS (SELECT stage FROM stg_deals_snapshot
                       WHERE stage IS NOT NULL AND stage NOT IN ('Closed Won', 'Closed Lost') GROUP BY stage)""",
) + "\nUNION ALL\n".join(_declared_check_sql(*t) for t in DECLARED_TESTS)
