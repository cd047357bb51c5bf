"""Replaces names, addresses and ids by invented ones that cannot be traced back without a secret."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaline.functions.stages import strip_ws

# Rounds of mixing; with four, ids masked with a secret cannot be told from random ones.
ROUNDS = 4
CONSONANTS, VOWELS = "bdfghjklmnprstvz", "a e i o u ai ei oi au ou ea ia io ua ue ui".split()
RECORD_TYPES = ("Standard Deal", "Enterprise Deal", "Partner Deal")


def keyed(secret: str, purpose: str, value: Column) -> Column:
    """A hexadecimal digest of ``value`` that only the holder of the secret can compute."""
    return F.sha2(F.concat(F.lit(f"{secret}|{purpose}|"), value, F.lit(f"|{secret}")), 256)


def masked_id(secret: str, value: Column) -> Column:
    """Another 64-bit id, different for different ids: both halves are mixed in turns, which can be undone with the secret."""
    left, right = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    for n in range(ROUNDS):
        mix = F.conv(F.substring(keyed(secret, f"id {n}", right.cast("string")), 1, 8), 16, 10).cast("bigint")
        left, right = right, left.bitwiseXOR(mix)
    return F.shiftleft(left, 32).bitwiseOR(right)


def masked_name(secret: str, value: Column) -> Column:
    """An invented name, the same for spellings that differ in case and white space only."""
    digest = keyed(secret, "name", F.regexp_replace(F.lower(strip_ws(value)), r"\s+", " "))
    vowels = F.array(*[F.lit(v) for v in VOWELS])

    def word(first: int) -> Column:
        parts = []
        for k in range(first, first + 5):
            parts.append(F.translate(F.substring(digest, 2 * k + 1, 1), "0123456789abcdef", CONSONANTS))
            parts.append(F.element_at(vowels, F.conv(F.substring(digest, 2 * k + 2, 1), 16, 10).cast("int") + 1))
        return F.initcap(F.concat(*parts))

    return F.concat(word(0), F.lit(" "), word(5))


def masked_email(secret: str, value: Column) -> Column:
    """An invented address, the same for spellings that differ in case and outer white space only."""
    return F.concat(F.substring(keyed(secret, "email", F.lower(strip_ws(value))), 1, 24), F.lit("@masked.example"))


def masked_column(secret: str, name: str) -> Column:
    """What the masked copy holds in column ``name``; NULL stays NULL."""
    value = F.col(name)
    if name in ("owner_id", "deal_id"):
        return masked_id(secret, value).alias(name)
    if name in ("name", "manager"):
        return masked_name(secret, value).alias(name)
    if name == "email":
        return masked_email(secret, value).alias(name)
    if name == "record_type":
        return F.when(value.isNull() | value.isin(*RECORD_TYPES), value).otherwise("Other").alias(name)
    return value
