"""Default reporting parameters.

Dates, weights and thresholds that the analyses take as parameters.  The
defaults describe the reporting calendar the exports were built for: the
first quarter of 2025 as the closed period, the second quarter as the next
period, and the Monday 2025-06-09 as the last complete snapshot week.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Reporting period (inclusive) whose closed deals count as bookings.
PERIOD = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
# The following period, used for next-quarter pipeline measures.
NEXT_PERIOD = (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
# The last complete weekly snapshot; later rows are a partial early load.
LATEST = dt.date(2025, 6, 9)
# Day from which ages, tenure and days-to-close are measured.
AS_OF = dt.date(2025, 6, 9)

# Win probability per forecast category; any other value, NULL included, weighs OTHER_WEIGHT.
CATEGORY_WEIGHTS = {"Commit": Decimal("0.90"), "Best Case": Decimal("0.50"), "Pipeline": Decimal("0.20")}
OTHER_WEIGHT = Decimal("0.10")

# Close-date risk bands in days from as_of: below 0 overdue, up to 30 closing soon, up to 90 on track.
RISK_DAYS = (30, 90)

# Won revenue of the previous quarter, the denominator of pipeline coverage.
BASELINE = Decimal("949347")
# Quota amounts above this are flagged as unrealistic.
MAX_TARGET = Decimal("1000000")
# Bookings target that the period's won revenue is compared with.
BOOKINGS_TARGET = Decimal("1160000")

# Buckets of the stored deal table (hashed on deal_id); None takes the session's
# spark.sql.shuffle.partitions.  Joins on deal_id skip the shuffle of that table
# when it has at least that many.
DEAL_BUCKETS = None


@dataclass(frozen=True)
class Reporting:
    """The dates and the baseline of one build of the reporting tables."""

    period: tuple[dt.date, dt.date] = PERIOD
    next_period: tuple[dt.date, dt.date] = NEXT_PERIOD
    latest: dt.date = LATEST
    as_of: dt.date = AS_OF
    baseline: Decimal = BASELINE
