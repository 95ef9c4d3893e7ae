"""Tests that compare each built-in query with its reference SQL."""

import sys

import pytest

from readmeter import plans
from readmeter.operators import skew
from readmeter.session import override_config
from tests.compare import assert_matches_sql


def get_reference_sql(name):
    return getattr(
        sys.modules[getattr(plans, name).__module__], f"{name.upper()}_SQL", None
    )


WITH_SQL = [name for name in plans.__all__ if get_reference_sql(name)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_dir, name):
    assert_matches_sql(
        getattr(plans, name)(spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_dir, small_pieces, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            getattr(plans, name)(spark, awkward_dir),
            get_reference_sql(name),
            awkward_dir,
        )


@pytest.mark.parametrize("name", plans.__all__)
def test_handles_empty_tables(spark, empty_dir, name):
    result = getattr(plans, name)(spark, empty_dir)
    if get_reference_sql(name):
        assert_matches_sql(result, get_reference_sql(name), empty_dir)
    else:
        assert result.collect() == []
