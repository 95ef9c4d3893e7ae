import pytest
from pyspark.sql.functions import spark_partition_id

from readmeter.operators import rule_studies
from readmeter.schemas import FEED_SCHEMA
from tests.compare import collect_rows
from tests.made_up import create, make_df, numbered


@pytest.mark.parametrize(
    "sweep", [rule_studies.compare_rules, rule_studies.compare_tolerances]
)
def test_partitions_stay_near_input_split_size_after_row_replication(
    spark, monkeypatch, sweep
):
    replicated_dfs = []
    original_merge = rule_studies.merge_sessions
    monkeypatch.setattr(
        rule_studies,
        "merge_sessions",
        lambda *args: replicated_dfs.append(args[0]) or original_merge(*args),
    )
    messages = numbered(create("10:05", i) for i in range(1000))
    totals = sweep(make_df(spark, messages, FEED_SCHEMA).coalesce(1))
    assert set(collect_rows(totals.select("visits"))) == {(len(messages),)}
    partition_sizes = replicated_dfs[0].groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_sizes)) < 1.5 * len(
        messages
    )
