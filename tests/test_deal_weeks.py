"""What is known of a deal's owner and amount in each week, from few and odd rows."""

from decimal import Decimal

from quotaline.operators import deal_weeks, merge
from quotaline.plans import inputs
from tests import support

SCHEMA = "deal_id bigint, snapshot_date string, stage string, amount decimal(18,2), owner_id bigint"
# Made-up snapshots: a deal that opens again, closings without an owner, repeated rows and rows without a key.
ROWS = [
    (1, "2025-01-06", "Closed Won", 10, 7), (1, "2025-01-13", "Proposal", 10, 7), (1, "2025-01-20", "closed lost ", 10, 7), (1, "2025-01-27", "Proposal", 12, 7),
    (2, "2025-01-13", "Closed Lost", 5, 7), (2, "2025-01-13", "Closed Lost", 5, 7),
    (3, "2025-01-06", "Closed Won", 5, None), (3, "2025-01-13", "Closed Won", 5, 7),
    (4, "2025-01-06", "Proposal", None, 7), (4, "2025-01-20", "Proposal", 3, None), (4, "2025-01-27", "Proposal", None, 7), (4, "2025-02-03", "Negotiation", 3, 8),
    (None, "2025-01-06", "Closed Won", 5, 7), (5, None, "Closed Won", 5, 7), (6, "2025-01-06", None, 5, 7),
]


def test_owner_records_and_amounts(spark):
    rows = spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3]), r[4]) for r in ROWS], SCHEMA).selectExpr(
        "deal_id", "cast(snapshot_date AS date) AS snapshot_date", "stage", "'Commit' AS forecast_category", "amount",
        "date '2025-03-01' AS close_date", "owner_id", "timestamp '2025-02-10 00:00:00' AS loaded_at",
    )
    found = {
        (r.deal_id, str(r.snapshot_date)): (r.amount_change, r.owner_closed, r.owner_won)
        for r in deal_weeks.deal_week_features(merge.merge_snapshots(rows)).collect()
    }
    assert found == {
        (1, "2025-01-13"): (0, 1, 1), (1, "2025-01-27"): (2, 2, 1),
        (4, "2025-01-06"): (None, 0, 0), (4, "2025-01-20"): (0, 0, 0), (4, "2025-01-27"): (None, 2, 1), (4, "2025-02-03"): (0, 0, 0),
    }


def test_merged_snapshots_are_built_once_for_the_owner_records(spark):
    """And once for the weeks themselves."""
    df = deal_weeks.deal_week_features(inputs.merged_snapshots(spark, support.data_dir("sf0.001")))
    assert df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(deal_id") == 2
