from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull, raise_error, when

from readmeter import Table
from readmeter.sources import table as table_module
from readmeter.sources.files import Folder
from readmeter.sources.published import publish
from readmeter.sources.scratch import materialise, shared_folder
from tests.compare import assert_rows, get_executed_plan
from tests.made_up import make_df

SCHEMA = "shelf int, key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "my table"), col("shelf"))
    seeded_table.append(
        make_df(spark, [(1, 1, 10), (1, 2, 20), (2, 3, 30)], SCHEMA), "first"
    )
    return seeded_table


def test_append_is_idempotent_per_label(spark, table):
    for value in (40, 41):
        Table(spark, table.path, col("shelf")).append(
            make_df(spark, [(2, 4, value)], SCHEMA), "second"
        )
    assert table.labels() == ["first", "second"]
    assert_rows(table.read([2, 99]), [(2, 3, 30), (2, 4, 40)])
    assert_rows(table.read([2], before="second"), [(2, 3, 30)])
    assert_rows(table.written_by("second"), [(2, 4, 40)])
    assert_rows(spark.read.schema(SCHEMA).parquet(*table.folders()), table.read())


def test_replace_can_empty_partition_without_deleting_files(spark, table, tmp_path):
    original_files = set(tmp_path.rglob("*"))
    table.replace(make_df(spark, [], SCHEMA), partitions=[1])
    assert_rows(table.read(), [(2, 3, 30)])
    table.replace(make_df(spark, [(3, 5, 50)], SCHEMA))
    assert_rows(table.read(), [(3, 5, 50)])
    assert original_files <= set(tmp_path.rglob("*"))


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([2]).inputFiles()
    changes_df = make_df(spark, [(1, 1, 11), (1, 2, None), (3, 5, 50)], SCHEMA)
    table.upsert(changes_df, ["key"], "second", deleted=isnull("value"))
    assert_rows(table.read(), [(1, 1, 11), (2, 3, 30), (3, 5, 50)])
    assert table.read([2]).inputFiles() == unaffected_files


def test_small_partitions_share_one_file_and_filter_is_pushed_down(spark, table):
    table.append(
        make_df(spark, [(partition, 0, 0) for partition in range(1000)], SCHEMA), "many"
    )
    assert len(table.written_by("many").inputFiles()) == 1
    assert "In(_part, [500,501])" in get_executed_plan(table.read([500, 501]))


def test_reads_only_latest_commit_log_entries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "RECEIPTS_PER_SUMMARY", 3)
    for version in range(8):
        df = make_df(spark, [(0, 0, version), (1 + version, 1, version)], SCHEMA)
        Table(spark, str(tmp_path), col("shelf")).replace(df, str(version), [0])
    opened_files, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: opened_files.append(name) or read_text(folder, name),
    )
    table = Table(spark, str(tmp_path))
    assert_rows(
        table.read(), [(0, 0, 7), *((1 + version, 1, version) for version in range(8))]
    )
    assert table.labels() == list("01234567") and len(opened_files) == 2
    assert_rows(table.read([0], before="3"), [(0, 0, 2)])


def test_publish_archives_previous_version_and_preserves_output_on_failure(
    spark, tmp_path
):
    for row_count in (3, 2):
        publish(spark.range(row_count), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="simulated crash"):
        publish(
            spark.range(1).select(raise_error("simulated crash").cast("long")),
            str(tmp_path),
            "numbers",
        )
    assert_rows(spark.read.parquet(f"{tmp_path}/numbers"), [(0,), (1,)])
    assert spark.read.parquet(f"{tmp_path}/_replaced/*").count() == 3


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", when(col("key") < 3, 0).otherwise(raise_error("simulated crash"))
    )
    with pytest.raises(Exception, match="simulated crash"):
        table.replace(failing_df, "second")
    assert not table.has("second")
    assert_rows(table.read().select("value"), [(10,), (20,), (30,)])


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds"):
        table.append(make_df(spark, [("a", "one")], "shelf string, key string"))


def test_reading_uninitialized_table_requires_schema(spark, tmp_path):
    assert_rows(Table(spark, str(tmp_path), schema=SCHEMA).read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "früh")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "spät")
    assert folder.read_text("note") == "früh"


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
