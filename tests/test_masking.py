"""A masked copy joins and counts like the original and gives nothing away."""

import re

from pyspark.sql import functions as F

from quotaline.plans import refresh
from quotaline.sources import lake
from quotaline.sources.exports import EXPORT_NAMES, load_exports
from tests import support


def test_masked_copy(spark):
    sf = support.data_dir("odd")
    refresh.masked_exports(spark, sf, "made-up secret")
    given = load_exports(spark, sf)
    masked = {n: lake.read_table(spark, "masked", n).collect() for n in EXPORT_NAMES}

    def plain(name, value):
        if value is None or name not in ("name", "manager", "email"):
            return value
        value = value.strip().lower()
        return value if name == "email" else re.sub(r"\s+", " ", value)

    replaced = {"owner_id", "deal_id", "name", "manager", "email"}
    for name in EXPORT_NAMES:
        original = getattr(given, name).collect()
        assert len(original) == len(masked[name])
        for column in replaced & set(original[0].asDict()):
            def sizes(rows, f=lambda v: v):
                count = {}
                for r in rows:
                    key = f(r[column])
                    count[key] = count.get(key, 0) + 1
                return sorted(count.values()), count.get(None)

            assert sizes(original, lambda v: plain(column, v)) == sizes(masked[name])
            left = {r[column] for r in original} & {r[column] for r in masked[name]}
            assert left <= {None}

    def joined(owners, deals):
        return deals.join(owners.select("owner_id", "segment"), "owner_id").groupBy("segment").agg(F.count("*"), F.sum("deal_amount"))

    tables = [lake.read_table(spark, "masked", n) for n in ("owners", "deals_meta")]
    assert support.norm_rows(joined(*tables).collect()) == support.norm_rows(joined(given.owners, given.deals_meta).collect())
    assert {r.record_type for r in masked["deals_meta"]} <= {"Standard Deal", "Enterprise Deal", "Partner Deal", "Other", None}


def test_secret_decides_the_copy(spark):
    sf = support.data_dir("odd")
    copies = [support.norm_rows(refresh.masked_exports(spark, sf, s).collect()) for s in ("a", "a", "b", None)]
    assert copies[0] == copies[1] and len({str(sorted(map(str, c))) for c in copies}) == 3
