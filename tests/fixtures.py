"""A small hand-built set of exports with known answers, written as Parquet for the query functions.

Reps, deals and weeks are made up for the tests.  Ids are small integers:
owners 1, 2 and 9 (9 matches no rep), deals 1 to 9.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from quotaline.sources.exports import DECLARED_COLUMNS

D = dt.date
TS = dt.datetime(2025, 6, 10, 5, 0, 0)

OWNERS_SCHEMA = (
    "owner_id bigint, name string, email string, role string, manager string, segment string, "
    "role_start_date date, role_end_date date"
)
DEALS_SCHEMA = (
    "deal_id bigint, owner_id bigint, created_date date, close_date date, deal_stage string, "
    "forecast_category string, deal_amount decimal(18,2), account_industry string, account_region string, "
    "account_size string, deal_source string, record_type string, deal_type string, deal_order_type string, "
    "exported_at timestamp"
)
SNAP_SCHEMA = (
    "deal_id bigint, snapshot_date date, stage string, forecast_category string, amount decimal(18,2), "
    "close_date date, owner_id bigint, loaded_at timestamp"
)
TARGETS_SCHEMA = "quarter string, owner_id bigint, segment string, target_amount decimal(18,2)"

OWNERS = [
    (1, "Rep One", None, "Account Executive", "Boss", "SMB", D(2024, 1, 1), None),
    (2, "Rep Two", None, "Account Executive", "Boss", "Enterprise", D(2024, 1, 1), D(2025, 4, 30)),
]


def _deal(i, owner, stage, amount, created, close, industry, region, deal_type):
    return (i, owner, created, close, stage, None, None if amount is None else Decimal(amount), industry, region,
            None, None, None, deal_type, None, TS)


DEALS = [
    _deal(1, 1, "Closed Won", "1000", D(2024, 12, 2), D(2025, 1, 1), "Tech", "EMEA", "New"),
    _deal(2, 1, "Closed Lost", "501", D(2025, 3, 10), D(2025, 3, 31), "Tech", "EMEA", "New"),
    _deal(3, 2, "Closed Won", "2000", D(2025, 4, 1), D(2025, 4, 1), "Retail", "LATAM", "Renewal"),
    _deal(4, 2, "Negotiation", "1005", D(2025, 3, 1), D(2025, 3, 15), None, "LATAM", "New"),
    _deal(5, 1, "Proposal", "101", D(2025, 5, 26), D(2025, 6, 9), "Tech", "EMEA", "New"),
    _deal(6, 9, "Prospecting", "300", D(2025, 6, 2), D(2025, 7, 10), "Tech", "EMEA", "New"),
    _deal(7, 1, "Qualification", "45", D(2025, 6, 2), D(2025, 9, 8), "Retail", "EMEA", "New"),
    _deal(9, 1, None, "10", D(2025, 6, 2), D(2025, 7, 9), "Retail", "EMEA", "New"),
]


def _snap(i, owner, day, stage, cat, amount, close):
    return (i, day, stage, cat, None if amount is None else Decimal(amount), close, owner,
            dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6)))


SNAPSHOTS = [
    _snap(1, 1, D(2024, 12, 9), "Prospecting", "Pipeline", "1000", D(2025, 1, 1)),
    _snap(1, 1, D(2024, 12, 16), "Qualification", "Pipeline", "1000", D(2025, 1, 1)),
    _snap(1, 1, D(2024, 12, 23), "Proposal", "Best Case", "1000", D(2025, 1, 1)),
    _snap(1, 1, D(2024, 12, 30), "Negotiation", "Commit", "1000", D(2025, 1, 1)),
    _snap(1, 1, D(2025, 1, 6), "Closed Won", "Closed", "1000", D(2025, 1, 1)),
    _snap(2, 1, D(2025, 3, 10), "Prospecting", "Pipeline", "501", D(2025, 3, 31)),
    _snap(2, 1, D(2025, 3, 17), "Qualification", "Pipeline", "501", D(2025, 3, 31)),
    _snap(2, 1, D(2025, 3, 24), "Prospecting", "Pipeline", "501", D(2025, 3, 31)),
    _snap(2, 1, D(2025, 3, 31), "Closed Lost", "Closed", "501", D(2025, 3, 31)),
    _snap(4, 1, D(2025, 6, 2), "Negotiation", "Commit", "1005", D(2025, 3, 15)),
    _snap(4, 2, D(2025, 6, 9), "Negotiation", "Commit", "1005", D(2025, 3, 15)),
    _snap(5, 1, D(2025, 5, 26), "Prospecting", "Pipeline", "101", D(2025, 6, 9)),
    _snap(5, 1, D(2025, 6, 2), "Prospecting", "Pipeline", "101", D(2025, 6, 9)),
    _snap(5, 1, D(2025, 6, 9), "Proposal", "Best Case", "101", D(2025, 6, 9)),
    _snap(6, 9, D(2025, 6, 9), "Prospecting", "Pipeline", "300", D(2025, 7, 10)),
    _snap(7, 1, D(2025, 6, 9), "Qualification", "Omitted", "45", D(2025, 9, 8)),
    _snap(8, 1, D(2025, 6, 9), "Prospecting", "Pipeline", None, None),
    _snap(9, 1, D(2025, 6, 9), None, "Pipeline", "10", D(2025, 7, 9)),
]

TARGETS = [
    ("2025 Q1", 1, "SMB", Decimal("1000000")),
    ("2025 Q2", 1, "SMB", Decimal("1000000.01")),
]


def write_exports(spark, owners=OWNERS, deals=DEALS, snapshots=SNAPSHOTS, targets=TARGETS) -> str:
    """Write the four exports as Parquet into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="run-fixture-", dir="/tmp")
    for name, rows, schema in [
        ("owners", owners, OWNERS_SCHEMA),
        ("deals_meta", deals, DEALS_SCHEMA),
        ("deals_snapshot", snapshots, SNAP_SCHEMA),
        ("targets", targets, TARGETS_SCHEMA),
    ]:
        df = spark.createDataFrame(rows, schema).select(*DECLARED_COLUMNS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
