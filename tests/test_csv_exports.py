"""Typed loading of CSV exports: odd texts stay unchanged, unreadable records are set aside whole."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from quotaline.plans import refresh
from quotaline.sources import lake
from quotaline.sources.exports import MissingColumnError

# Made-up exports, columns in another order than declared.
FILES = {
    "targets": """target_amount,segment,quarter,owner_id,note
100.00," SMB ",2025 Q1,1,x
,"",2025 Q1,2,x
n/a,"a, ""b""\r\nc",2025 Q1,3,x
1.005,SMB,2025 Q1,4,x
7.5,Ünï \\ co,,9223372036854775807,x
8,SMB,2025 Q1,9223372036854775808,x
9,SMB
""",
    "owners": """role_end_date,role_start_date,segment,manager,role,email,name,owner_id
,2024-01-31,,"line
break",AE,,"O'Hara ",1
,2024-02-30,,,AE,,Bad Day,2
2024,2024-01-31,,,AE,,No Day,3
""",
    "deals_snapshot": """loaded_at,owner_id,close_date,amount,forecast_category,stage,snapshot_date,deal_id
2025-01-07T01:30:00.123456+02:00,1,2025-02-01,-5.10,Commit,Proposal,2025-01-06,10
soon,1,2025-02-01,5,Commit,Proposal,2025-01-06,11
""",
    "deals_meta": "exported_at,deal_order_type,deal_type,record_type,deal_source,account_size,account_region,account_industry,"
    "deal_amount,forecast_category,deal_stage,close_date,created_date,owner_id,deal_id\n",
}


def _folder(files):
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
    return folder


def test_typed_tables_and_rejected_records(spark):
    for _ in range(2):  # a second run replaces the tables
        report = {r.table_name: tuple(r)[1:] for r in refresh.load_csv_exports(spark, _folder(FILES)).collect()}
    assert report == {"owners": (3, 1, 2), "deals_meta": (0, 0, 0), "deals_snapshot": (2, 1, 1), "targets": (7, 3, 4)}
    targets = {tuple(r) for r in lake.read_table(spark, "bronze", "targets").collect()}
    assert targets == {
        ("2025 Q1", 1, " SMB ", Decimal("100.00")), ("2025 Q1", 2, "", None), (None, 2**63 - 1, "Ünï \\ co", Decimal("7.50")),
    }
    rejected = lake.read_table(spark, "quarantine", "targets_csv").collect()
    assert {(r.target_amount, r.segment, r.owner_id, r.note) for r in rejected if r.unparsed_record is None} == {
        ("n/a", 'a, "b"\r\nc', "3", "x"), ("1.005", "SMB", "4", "x"), ("8", "SMB", "9223372036854775808", "x"),
    }
    assert [r.unparsed_record.strip() for r in rejected if r.unparsed_record] == ["9,SMB"]
    owner = lake.read_table(spark, "bronze", "owners").first()
    assert (owner.name, owner.manager, owner.role_start_date) == ("O'Hara ", "line\nbreak", dt.date(2024, 1, 31))
    snap = lake.read_table(spark, "bronze", "deals_snapshot").selectExpr("amount", "unix_micros(loaded_at) AS at").first()
    assert snap.at == 1736206200123456 and snap.amount == Decimal("-5.10")


def test_missing_column_fails(spark):
    with pytest.raises(MissingColumnError, match="target_amount"):
        refresh.load_csv_exports(spark, _folder(FILES | {"targets": "segment,quarter,owner_id\n"}))


def test_files_without_rejected_records_are_read_once(spark, monkeypatch):
    """Made-up targets in two files; the one in which every record fits is gone when the rejected ones are set aside."""
    folder = _folder({n: text for n, text in FILES.items() if n != "targets"})
    header = "quarter,owner_id,segment,target_amount\n"
    os.mkdir(os.path.join(folder, "targets.csv"))
    for name, text in {"all fit 100%.csv": "2025 Q1,1,SMB,5\n2025 Q1,2,SMB,6\n", "one is odd 50%.csv": "2025 Q1,3,SMB,7\n2025 Q1,4,SMB,n/a\n"}.items():
        with open(os.path.join(folder, "targets.csv", name), "w") as f:
            f.write(header + text)
    replace = lake.replace_tables

    def without_the_first_file(tables, layer, parallelism):
        if layer == "quarantine":
            os.remove(os.path.join(folder, "targets.csv", "all fit 100%.csv"))
        return replace(tables, layer, parallelism)

    monkeypatch.setattr(lake, "replace_tables", without_the_first_file)
    report = {r.table_name: tuple(r)[1:] for r in refresh.load_csv_exports(spark, folder).collect()}
    assert report["targets"] == (4, 3, 1)
    assert [r.owner_id for r in lake.read_table(spark, "quarantine", "targets_csv").collect()] == ["4"]
    assert lake.read_table(spark, "quarantine", "deals_meta_csv").columns[-1] == "unparsed_record"
