"""Layer builds, merges and history maintenance: re-runs, order and replays do not change results."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quotaline.operators import history, merge
from quotaline.plans import history_store, quality, refresh, staging
from quotaline.plans import bookings, pipeline, velocity
from quotaline.sources import lake
from quotaline.sources.exports import load_exports, read_export
from tests import fixtures, support


def test_ingest_replaces_and_keeps_rows(spark):
    sf = support.data_dir("odd")
    first = {r.table_name: r for r in refresh.ingest_raw_exports(spark, sf).collect()}
    second = {r.table_name: r for r in refresh.ingest_raw_exports(spark, sf).collect()}
    for name, r in second.items():
        assert r.rows_read == r.rows_written == first[name].rows_written
        raw = read_export(spark, sf, name)
        stored = lake.read_table(spark, "bronze", name)
        assert support.norm_rows(stored.collect()) == support.norm_rows(raw.collect())


def test_full_refresh_counts_and_rerun(spark):
    sf = support.data_dir("odd")
    counts = {(r.layer, r.table_name): r.row_count for r in refresh.full_refresh(spark, sf).collect()}
    assert len(counts) == 12
    expected = {
        ("silver", "stg_owners"): staging.stg_owners, ("silver", "stg_deals_meta"): staging.stg_deals_meta,
        ("silver", "stg_deals_snapshot"): staging.stg_deals_snapshot, ("silver", "stg_targets"): staging.stg_targets,
        ("gold", "period_bookings"): bookings.period_bookings, ("gold", "deal_velocity"): velocity.deal_velocity,
        ("gold", "funnel_conversion"): velocity.funnel_conversion,
        ("gold", "sales_cycle_by_segment"): bookings.sales_cycle_by_segment,
        ("gold", "open_book_coverage"): pipeline.open_book_coverage,
        ("gold", "weighted_forecast"): pipeline.weighted_forecast,
        ("gold", "open_book_by_category"): pipeline.open_book_by_category,
        ("gold", "open_book_by_rep"): pipeline.open_book_by_rep,
    }
    gold_before = support.norm_rows(lake.read_table(spark, "gold", "open_book_by_rep").collect())
    again = {(r.layer, r.table_name): r.row_count for r in refresh.full_refresh(spark, sf).collect()}
    assert again == counts
    assert support.norm_rows(lake.read_table(spark, "gold", "open_book_by_rep").collect()) == gold_before
    for key, fn in expected.items():
        assert counts[key] == fn(spark, sf).count(), key
    checks = lake.read_table(spark, "audit", "data_tests").collect()
    assert len(checks) == 15


def test_data_tests_report_failures_without_raising(spark):
    sf = support.data_dir("odd")
    got = {(r.layer, r.table_name, r.column_name, r.check_name): r for r in refresh.data_tests(spark, sf).collect()}
    assert len(got) == 15
    assert not got[("bronze", "owners", "owner_id", "not_null")].passed
    assert got[("silver", "stg_owners", "owner_id", "not_null")].passed
    assert not got[("silver", "stg_deals_meta", "deal_id", "unique")].passed


def test_planted_faults_are_found(spark):
    owners = fixtures.OWNERS + [fixtures.OWNERS[0], (None, "Nobody", None, "Account Executive", None, "smb", None, None)]
    snaps = fixtures.SNAPSHOTS + [(77, dt.date(2025, 6, 9), "Won?", "Commit", Decimal(5), None, 555,
                                   dt.datetime(2025, 6, 10, 6))]
    folder = fixtures.write_exports(spark, owners=owners, snapshots=snaps)
    unique = {r.table_name: r for r in quality.check_unique(spark, folder).collect()}
    assert unique["owners"].failures == 1 and not unique["owners"].passed
    assert unique["deals_meta"].passed
    nulls = {(r.table_name, r.column_name): r.failures for r in quality.check_not_null(spark, folder).collect()}
    assert nulls[("owners", "owner_id")] == 1
    accepted = {(r.table_name, r.column_name): r for r in quality.accepted_values_check(spark, folder).collect()}
    assert accepted[("owners", "segment")].failures == 1
    assert accepted[("deals_snapshot", "stage")].bad_values == 1
    ri = {r.child: r for r in quality.referential_integrity_check(spark, folder).collect()}
    assert ri["deals_snapshot.deal_id"].orphan_keys == 2  # deals 8 and 77 have no deal row
    assert ri["deals_snapshot.owner_id"].orphan_keys == 2  # owners 9 and 555
    q = {(r.table_name, r.reason): r.failed_rows for r in quality.quarantine_invalid_rows(spark, folder).collect()}
    assert len(q) == 13
    assert q[("deals_snapshot", "unknown_stage")] == 2  # NULL stage and 'Won?'
    assert q[("owners", "null_owner_id")] == 1
    stored = lake.read_table(spark, "silver", "quarantine_deals_snapshot").count()
    kept = lake.read_table(spark, "silver", "valid_deals_snapshot").count()
    assert stored == 2 and kept == len(snaps) - 2


def test_current_deals_laws(spark):
    ex = load_exports(spark, support.data_dir("odd"))
    meta = ex.deals_meta
    once = merge.current_deals(meta)
    twice = merge.current_deals(meta.unionByName(meta))
    reordered = merge.current_deals(meta.orderBy(F.rand(7)).repartition(5))
    base = support.norm_rows(once.collect())
    assert support.norm_rows(twice.collect()) == base
    assert support.norm_rows(reordered.collect()) == base
    assert once.count() == once.select("deal_id").distinct().count()
    latest_export = meta.groupBy("deal_id").agg(F.max("exported_at").alias("m"))
    stale = once.join(latest_export, "deal_id").filter(F.col("exported_at") < F.col("m")).count()
    assert stale == 0


def test_upsert_in_any_order_and_rerun(spark):
    meta = read_export(spark, support.data_dir("odd"), "deals_meta")
    newest = meta.agg(F.max("exported_at")).first()[0]
    older = meta.filter(F.col("exported_at") < F.lit(newest))
    latest = meta.filter(F.col("exported_at") == F.lit(newest))
    expected = support.norm_rows(merge.current_deals(meta).collect())
    a = "upsert_order_a"
    staging.upsert_current_deals(latest, name=a)
    staging.upsert_current_deals(older, name=a)  # an older export arrives late
    got = staging.upsert_current_deals(latest, name=a)  # the same export again
    assert support.norm_rows(got.collect()) == expected


def test_history_versions_cover_each_date_once(spark):
    merged = merge.merge_snapshots(read_export(spark, support.data_dir("odd"), "deals_snapshot"))
    versions = history.deal_history_versions(merged)
    covered = merged.alias("m").join(
        versions.alias("v"),
        (F.col("m.deal_id") == F.col("v.deal_id")) & (F.col("m.snapshot_date") >= F.col("v.valid_from"))
        & (F.col("v.valid_to").isNull() | (F.col("m.snapshot_date") < F.col("v.valid_to"))),
    ).groupBy("m.deal_id", "m.snapshot_date").count()
    assert covered.filter("count <> 1").count() == 0
    assert covered.count() == merged.count()


def test_history_merged_in_load_order_equals_rebuild(spark):
    rows = read_export(spark, support.data_dir("sf0.01"), "deals_snapshot").cache()
    cut = F.lit(dt.datetime(2025, 3, 3))
    history_store.rebuild_history(merge.merge_snapshots(rows.filter(F.col("loaded_at") < cut)), name="history_test")
    merged = merge.merge_snapshots(rows)
    got = history_store.merge_new_weeks(rows.filter(F.col("loaded_at") >= cut), merged, name="history_test")
    expected = history.deal_history_versions(merged)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_results_do_not_depend_on_partitioning(spark):
    sf = support.data_dir("odd")
    base = support.norm_rows(velocity.stage_runs(spark, sf).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert support.norm_rows(velocity.stage_runs(spark, sf).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_csv_exports_load_as_strings_and_refresh_alike(spark):
    import os
    import tempfile

    sf = support.data_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    for name in ("owners", "deals_meta", "deals_snapshot", "targets"):
        df = read_export(spark, sf, name)
        cast = df.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if t == "timestamp" else F.col(c).cast("string")
                           for c, t in df.dtypes])
        (cast.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv")))
    counts = {r.table_name: r.rows_written for r in refresh.ingest_raw_exports(spark, folder, fmt="csv").collect()}
    assert counts == {n: read_export(spark, sf, n).count() for n in counts}
    assert all(t == "string" for _, t in lake.read_table(spark, "bronze", "owners").dtypes)
    from_csv = {(r.layer, r.table_name): r.row_count for r in refresh.full_refresh(spark, folder, fmt="csv").collect()}
    from_parquet = {(r.layer, r.table_name): r.row_count for r in refresh.full_refresh(spark, sf).collect()}
    assert from_csv == from_parquet, {k: (from_csv[k], from_parquet[k]) for k in from_csv if from_csv[k] != from_parquet[k]}


def test_data_tests_find_a_fault_in_a_stored_table(spark):
    sf = support.data_dir("sf0.001")
    before = {tuple(r)[:4]: r.failures for r in refresh.data_tests(spark, sf).collect()}
    layer = f"gold_{lake.source_tag(sf)}"
    stored = lake.read_table(spark, layer, "deal_velocity")
    lake.replace_table(stored.withColumn("stage", F.lit(None).cast("string")), layer, "deal_velocity")
    after = {tuple(r)[:4]: r.failures for r in refresh.data_tests(spark, sf).collect()}
    assert {k: n for k, n in after.items() if n != before[k]} == {("gold", "deal_velocity", "stage", "not_null"): stored.count()}


def test_stored_history_recomputes_only_changed_deals(spark, monkeypatch):
    merged = merge.merge_snapshots(read_export(spark, support.data_dir("odd"), "deals_snapshot"))
    part = merged.filter(~((F.col("deal_id") % 10 == 3) & (F.col("snapshot_date") > "2025-01-01")))
    history_store.refresh_history(part, "history_refreshed")
    seen = []
    versions = history_store.history.deal_history_versions
    monkeypatch.setattr(history_store.history, "deal_history_versions", lambda df: seen.append(df) or versions(df))
    got = history_store.refresh_history(merged, "history_refreshed")
    assert {r[0] % 10 for r in seen[0].select("deal_id").distinct().collect()} == {3}
    assert support.norm_rows(got.collect()) == support.norm_rows(versions(merged).collect())
    fewer = merged.filter("deal_id % 7 <> 0")
    assert support.norm_rows(history_store.refresh_history(fewer, "history_refreshed").collect()) == support.norm_rows(versions(fewer).collect())
