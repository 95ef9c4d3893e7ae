import os

import pytest
from pyspark.sql import SparkSession

from readmeter import Table
from readmeter.operators.skew import MIN_PIECE_ROWS_SETTING
from readmeter.session import STARTUP_CONFIG, override_config
from tests.made_up import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a half-hour UTC offset, so any use of local time produces a wrong result."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config(map=STARTUP_CONFIG)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(output_dir, seed=0, count=0)
    return str(output_dir)


@pytest.fixture
def small_pieces(spark):
    """Lower the skew threshold so hot keys are split even in small tables."""
    with override_config(spark, {MIN_PIECE_ROWS_SETTING: "8"}):
        yield


@pytest.fixture
def crash_before_write(monkeypatch):
    """Return a function that makes the next write to a table fail, simulating a job crash just before the write."""
    original_write = Table._write
    paths_to_fail = set()

    def write_or_crash(table, *args, **kwargs):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise RuntimeError("simulated crash")
        original_write(table, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", write_or_crash)
    return lambda table: paths_to_fail.add(table.path)
