import pytest

from readmeter.llm import joins
from readmeter.session import override_config


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with override_config(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        yield


@pytest.fixture
def large_data_plans(spark, monkeypatch):
    """Force the shuffle joins and salting that a large corpus would trigger."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
