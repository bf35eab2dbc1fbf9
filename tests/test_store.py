import pytest
from pyspark.sql.functions import lit, nullifzero

from tests.helpers import collect_sorted_rows
from textlens.operators.features import attach_features, check_one_value_per_letter
from textlens.plans.stages import Stages, open_store
from textlens.session import shared_folder
from textlens.sources import files
from textlens.sources.store import MANIFEST


@pytest.fixture
def store(spark, config):
    return open_store(spark, config)


def features(spark, **values):
    letters_df = spark.range(2).selectExpr("'train' AS split", "id AS pk_id")
    return letters_df.withColumns({name: lit(value) for name, value in values.items()})


def test_save_replaces_table_without_affecting_existing_readers(spark, store):
    original_df = store.save("numbers", spark.range(3))
    store.save("numbers", store.load("numbers").selectExpr("id * 2 AS id"))
    assert collect_sorted_rows(store.load("numbers")) == [(0,), (2,), (4,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert len(store.superseded("numbers")) == 1


def test_interrupted_write_keeps_previous_snapshot_current(spark, store):
    store.save("numbers", spark.range(1))
    with pytest.raises(InterruptedError), store.writing("numbers") as snapshot:
        snapshot.write(spark.range(5))
        files.write_text(spark, snapshot.part(MANIFEST), '{"notes": {')
        raise InterruptedError
    assert collect_sorted_rows(store.load("numbers")) == [(0,)]
    assert store.superseded("numbers") == []


def test_versions_are_independent(spark, store):
    store.save("numbers", spark.range(1))
    with pytest.raises(LookupError, match="v9"):
        store.at("v9").load("numbers")


def test_empty_partitioned_table_preserves_schema(spark, store):
    empty_df = features(spark, size=1).limit(0)
    assert (
        store.save("letters", empty_df, partition_by=["split"]).dtypes
        == empty_df.dtypes
    )


def test_csv_round_trip_preserves_schema_and_values(spark, store):
    values = [
        None,
        "",
        " ",
        " a,b ",
        '"',
        '""',
        "a\\",
        "\\N",
        "null",
        "line\nfeed",
        "cr\r\nlf",
        "lone\r",
        "é",
        "#x",
    ]
    df = spark.createDataFrame(
        [(n, value, value) for n, value in enumerate(values)],
        "id bigint, a string, b string",
    )
    with store.writing("table") as snapshot:
        snapshot.write_csv(df)
    assert store.load("table").dtypes == df.dtypes
    assert collect_sorted_rows(store.load("table")) == collect_sorted_rows(df)


def test_load_features_returns_latest_values_by_name(spark, store):
    store.save_features("first", features(spark, size=1, flag=True))
    store.save_features("second", features(spark, size=2))
    store.save_features(
        "first", features(spark, **{"odd.name": "x"}).where("pk_id = 1")
    )
    loaded_df = store.load_features("odd.name", "size", "flag")
    assert collect_sorted_rows(loaded_df) == [
        ("train", 0, None, 2, True),
        ("train", 1, "x", 2, True),
    ]
    with pytest.raises(LookupError, match="colour"):
        store.load_features("size", "colour")


def test_features_from_different_versions_join_by_key(spark, store):
    store.at("v2").save_features("old", features(spark, pages=7).where("pk_id = 0"))
    store.save_features("new", features(spark, size=3))
    joined_df = attach_features(
        features(spark),
        store.at("v2").load_features("pages"),
        store.load_features("size"),
    )
    assert collect_sorted_rows(joined_df) == [("train", 0, 7, 3), ("train", 1, None, 3)]


def test_feature_check_rejects_missing_rows_duplicates_and_nulls(spark):
    valid_df = features(spark, size=1)
    check_one_value_per_letter(valid_df, 2)
    duplicates_df = valid_df.withColumn("pk_id", lit(0))
    nulls_df = valid_df.withColumn("size", nullifzero("pk_id"))
    for invalid_df in (valid_df.limit(1), duplicates_df, nulls_df):
        with pytest.raises(ValueError, match="one value for each"):
            check_one_value_per_letter(invalid_df, 2)


def test_stage_is_rebuilt_only_on_dependency_change_or_request(spark, store):
    def run_stage(dependencies, rebuild=()):
        stages = Stages(store, retries=0, rebuild=rebuild)
        stages.ensure(
            "numbers", dependencies, lambda snapshot: snapshot.write(spark.range(2))
        )
        return stages.actions["numbers"]

    assert [
        run_stage([1]),
        run_stage([1]),
        run_stage([2]),
        run_stage([2], ["numbers"]),
    ] == ["built", "reused", "built", "built"]


def test_failed_stage_is_retried_once(spark, store):
    def make_flaky_builder(failures: list[Exception]):
        def build(snapshot):
            snapshot.write(spark.range(len(failures) + 1))
            if failures:
                raise failures.pop()

        return build

    assert (
        Stages(store, retries=1)
        .ensure("once", [], make_flaky_builder([OSError()]))
        .read()
        .count()
        == 1
    )
    with pytest.raises(OSError):
        Stages(store, retries=1).ensure(
            "twice", [], make_flaky_builder([OSError(), OSError()])
        )
    assert store.latest("twice") is None


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert shared_folder(session) == str(tmp_path)
