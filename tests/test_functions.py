"""Column helpers: exact rounding, canonical spelling, calendar helpers, time-zone independence."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from quotaline.functions import stages as st
from quotaline.functions.dates import utc_date, week_start, whole_days_since_midnight
from quotaline.functions.numeric import rounded_ratio
from quotaline.plans import quality, velocity
from tests import support


def _expected(n, d, factor, digits):
    """round(n / d * factor, digits) half away from zero, with exact fractions."""
    if d == 0:
        return None
    q = Fraction(n) / Fraction(d) * factor
    scaled = abs(q) * 10**digits
    whole = (scaled.numerator * 2 + scaled.denominator) // (2 * scaled.denominator)
    value = Decimal(whole).scaleb(-digits)
    return float(value if q >= 0 else -value)


@settings(max_examples=40, deadline=None)
@given(st_.lists(st_.tuples(st_.integers(-10**9, 10**9), st_.integers(-5000, 5000)), min_size=1, max_size=30))
def test_rounded_ratio_is_exact_for_integers(spark, pairs):
    pairs = pairs + [(9, 2000), (23, 80), (1, 3), (-9, 2000), (5, 0)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [_expected(n, d, 100, 1) for n, d in pairs]


@settings(max_examples=30, deadline=None)
@given(st_.lists(st_.tuples(st_.decimals(-10**9, 10**9, places=2, allow_nan=False, allow_infinity=False),
                            st_.decimals(-10**7, 10**7, places=2, allow_nan=False, allow_infinity=False)),
                 min_size=1, max_size=20))
def test_rounded_ratio_is_exact_for_money(spark, pairs):
    df = spark.createDataFrame(pairs, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), factor=1, digits=2)).collect()]
    assert got == [_expected(n, d, 1, 2) for n, d in pairs]


def test_canonical_spelling(spark):
    # Labels as a CRM might send them, padded and mis-cased.
    values = ["Prospecting", " prospecting ", "\tCLOSED WON\n", "Qualification ", "Closed won", "Other", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(st.canonical_stage(F.col("s"))).collect()]
    assert got == ["Prospecting", "Prospecting", "Closed Won", "Qualification", "Closed Won", "Other", None, ""]
    flags = df.select(st.is_open(F.col("s")), st.is_won(F.col("s"))).collect()
    assert [tuple(r) for r in flags][-2:] == [(False, False), (True, False)]


def test_week_start_is_the_monday_on_or_before(spark):
    days = [dt.date(2025, 6, 9) + dt.timedelta(days=i) for i in range(-3, 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_start(F.col("d"))).collect()]
    assert got == [d - dt.timedelta(days=d.weekday()) for d in days]


def test_dates_do_not_depend_on_session_time_zone(spark):
    ts = dt.datetime(2025, 6, 10, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, dt.date(2025, 6, 9))], "t timestamp, d date")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(utc_date(F.col("t")), whole_days_since_midnight(F.col("d"), F.col("t"))).first()
            sf = support.data_dir("sf0.001")
            fresh = sorted(tuple(r) for r in quality.check_freshness(spark, sf).collect())
            late = sorted(tuple(r) for r in velocity.late_arrival_report(spark, sf).collect())
            results.append((tuple(row), fresh, late))
        assert results[0][0] == (dt.date(2025, 6, 10), 1)
        assert all(r == results[0] for r in results)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
