"""Helpers shared by the tests: row normalisation and the SQL checks of query results."""

from __future__ import annotations

import datetime as dt
import importlib
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

EXPORTS = ("owners", "deals_meta", "deals_snapshot", "targets")
PLAN_MODULES = (
    "plans.bookings", "plans.pipeline", "plans.velocity", "plans.quality", "plans.staging", "plans.forecasting",
    "plans.refresh", "plans.backfill", "plans.markets", "plans.models", "streaming.incremental", "streaming.latest_state", "streaming.weekly_book",
    "streaming.stall_alarms",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def norm_value(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def sql_checked_queries():
    """(name, query function, SQL) for every query whose module states its result in SQL."""
    out = []
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"quotaline.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if fn is not None:
                    out.append((name, fn, getattr(mod, attr)))
    return sorted(out)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = norm_rows(spark_rows), norm_rows(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"
