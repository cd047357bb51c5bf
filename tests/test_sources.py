"""Layer storage helpers: namespaces, whole-table replacement and the checkpoint folder."""

from quotaline.sources import lake


def test_layer_names_are_trimmed_or_default():
    assert lake.layer_database(" silver ") == "silver"
    assert lake.layer_database(None) == "default"
    assert lake.layer_database("   ") == "default"
    assert lake.table_name("gold", "weighted_forecast") == "gold.weighted_forecast"


def test_replace_table_round_trip_and_replace(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    stored = lake.replace_table(first, " scratch ", "round_trip")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "a"), (2, "b")]
    second = spark.createDataFrame([(3, "c")], "k bigint, v string")
    lake.replace_table(second, "scratch", "round_trip")
    assert [tuple(r) for r in lake.read_table(spark, "scratch", "round_trip").collect()] == [(3, "c")]


def test_partitioned_table_keeps_column_order(spark):
    df = spark.createDataFrame([(1, "2025-06-09", 5.0), (2, "2025-06-16", 6.0)], "k bigint, day string, x double")
    stored = lake.replace_table(df, "scratch", "by_day", partition_by=["day"])
    assert stored.columns == ["k", "day", "x"]
    assert stored.count() == 2


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    assert lake.checkpoint_root(spark) == configured.rstrip("/")
    before = spark.sparkContext.getCheckpointDir()
    lake.ensure_checkpoint_dir(spark)
    if before is not None:
        assert spark.sparkContext.getCheckpointDir() == before


def test_source_tag_is_stable_per_folder():
    assert lake.source_tag("/data/feed/") == lake.source_tag("/data/feed")
    assert lake.source_tag("/data/feed") != lake.source_tag("/data/other")
