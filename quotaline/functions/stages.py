"""Stage and forecast-category vocabulary and the flags derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaline import config

# The deal stages in funnel order; the last two are closed.
STAGES = ("Prospecting", "Qualification", "Proposal", "Negotiation", "Closed Won", "Closed Lost")
OPEN_STAGES = STAGES[:4]
WON = "Closed Won"
LOST = "Closed Lost"
# Forecast categories as spelled in the CRM.
CATEGORIES = ("Pipeline", "Best Case", "Commit", "Closed", "Omitted")
# Funnel pairs: each stage and the stage a converting deal reaches next.
FUNNEL_PAIRS = (
    ("Prospecting", "Qualification"),
    ("Qualification", "Proposal"),
    ("Proposal", "Negotiation"),
    ("Negotiation", "Closed Won"),
)
# Rank of forecast categories from weakest to strongest call.
CATEGORY_RANK = {"Pipeline": 1, "Best Case": 2, "Commit": 3}


# White space removed from both ends of labels: space, tab, line feed, carriage return, vertical tab, form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def canonical(col: Column, names: Iterable[str]) -> Column:
    """Trim a label and, when it matches one of ``names`` ignoring case, use that spelling.

    One lookup in a literal map keyed by the lower-case names.
    """
    trimmed = strip_ws(col)
    spelling = F.create_map(*[x for n in names for x in (F.lit(n.lower()), F.lit(n))])
    return F.coalesce(spelling[F.lower(trimmed)], trimmed)


def canonical_stage(col: Column) -> Column:
    return canonical(col, STAGES)


def canonical_category(col: Column) -> Column:
    return canonical(col, CATEGORIES)


def is_won(stage: Column) -> Column:
    """Exact match on 'Closed Won'; false, never NULL, for a NULL stage."""
    return stage.isNotNull() & (stage == F.lit(WON))


def is_lost(stage: Column) -> Column:
    return stage.isNotNull() & (stage == F.lit(LOST))


def is_open(stage: Column) -> Column:
    """A stage that is present and neither closed value (compared exactly)."""
    return stage.isNotNull() & ~stage.isin(WON, LOST)


def is_open_canonical(stage: Column) -> Column:
    """One of the four open stages, for labels already in canonical spelling."""
    return stage.isNotNull() & stage.isin(*OPEN_STAGES)


def stage_order(stage: Column, stages: Iterable[str] = STAGES[:5]) -> Column:
    """1-based position of a canonical stage in ``stages``; NULL for any other value."""
    out = None
    for i, name in enumerate(stages, start=1):
        cond = stage == F.lit(name)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def category_rank(category: Column) -> Column:
    out = None
    for name, rank in CATEGORY_RANK.items():
        cond = category == F.lit(name)
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    return out


def category_weight(
    category: Column,
    weights: Mapping[str, Decimal] | None = None,
    other: Decimal | None = None,
) -> Column:
    """Win probability of a forecast category as decimal(3,2); exact match, others weigh ``other``."""
    weights = config.CATEGORY_WEIGHTS if weights is None else weights
    other = config.OTHER_WEIGHT if other is None else other
    out = None
    for name, w in weights.items():
        cond = category.isNotNull() & (category == F.lit(name))
        val = F.lit(Decimal(w)).cast("decimal(3,2)")
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out.otherwise(F.lit(Decimal(other)).cast("decimal(3,2)"))


def in_range(col: Column, bounds) -> Column:
    """Inclusive range test that is false, never NULL, for a NULL value."""
    lo, hi = bounds
    return col.isNotNull() & col.between(F.lit(lo), F.lit(hi))
