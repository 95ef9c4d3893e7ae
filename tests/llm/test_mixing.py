import random
from collections import Counter
from itertools import cycle
from math import floor

import pytest

from readmeter.llm import queries
from readmeter.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_source_targets,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import read_parquet_rows, table, with_conflicting_columns

DOC_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, small_pieces):
    sources = [
        "",
        "B",
        "a",
        *(f"s{i:02}" for i in range(30)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    docs_df = table(
        spark, [(1, "x", source) for source in sources[::-1] * 2], DOC_SCHEMA
    )
    assert_rows(
        assign_cyclic_weights(docs_df, (5, 2, 1)), zip(sources, cycle([5.0, 2.0, 1.0]))
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 1, "small": 9, "large": 90, "wordless": 0, None: 20}
    docs_df = table(
        spark, [(1, "w\t" * size, source) for source, size in sizes.items()], DOC_SCHEMA
    )
    weights_df = table(
        spark, [(source, 1.0) for source in [*sizes, "absent"]], WEIGHT_SCHEMA
    )
    targets = dict(
        collect_rows(
            compute_source_targets(docs_df, weights_df).select("source", "target")
        )
    )
    assert targets == pytest.approx(
        {"tiny": 3, "small": 27, "large": 45, "wordless": 0, None: 45}
    )


def test_copy_count_is_stochastically_rounded_sampling_rate(spark, large_data_plans):
    docs_df = table(
        spark,
        [(i, "one two", "hot" if i % 4 else "rare") for i in range(8000)],
        DOC_SCHEMA,
    )
    mixed_df = mix_sources(
        docs_df, table(spark, [("hot", 17.0), ("rare", 23.0)], WEIGHT_SCHEMA)
    )
    copies = Counter(doc_id for doc_id, *_ in collect_rows(mixed_df))
    for rate, ids in ((2.3, range(0, 8000, 4)), (17 / 30, range(1, 8000, 2))):
        assert {copies[doc_id] for doc_id in ids} == {floor(rate), floor(rate) + 1}
        assert sum(copies[doc_id] for doc_id in ids) / len(ids) == pytest.approx(
            rate, abs=0.03
        )


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * round(rng.lognormvariate(4, 1)), f"s{i % 12}") for i in range(720)
    ]
    docs_df = table(spark, rows, DOC_SCHEMA)

    def compute_relative_errors(**options):
        mixed_df = mix_sources(
            docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), details="mix", **options
        )
        target_ratios = Counter()
        for source, mix in collect_rows(mixed_df.select("source", "mix")):
            target_ratios[source] += mix["size"] * (mix["copy"] > 0) / mix["target"]
        return [abs(ratio - 1) for _, ratio in sorted(target_ratios.items())]

    best_errors = compute_relative_errors()
    single_attempt_errors = compute_relative_errors(attempts=1)
    assert len(best_errors) == 12 and max(best_errors) < 0.05 < 0.2 < max(
        single_attempt_errors
    )
    assert all(
        best <= single + 1e-9
        for best, single in zip(best_errors, single_attempt_errors)
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rows = [
        (1, None, None),
        (None, "a", None),
        (2, "", None),
        (3, "b", None),
        (3, "b", None),
        (4, "c d e", "other"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOC_SCHEMA), "rate", "_plan", "_copy", "_key", "key"
    )
    mixed_df = mix_sources(
        docs_df.repartition(3), table(spark, [(None, 1.0)], WEIGHT_SCHEMA)
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df, [(*row, *["extra"] * 5) for row in rows[:5] * 2])


def test_handles_long_text_and_empty_input(spark):
    docs_df = table(spark, [(1, "word " * 300_000, "a")], DOC_SCHEMA)
    weights_df = table(spark, [("a", 1.0)], WEIGHT_SCHEMA)
    assert_rows(
        mix_sources(docs_df, weights_df, details="mix").select(
            "mix.size", "mix.copies"
        ),
        [(300_000, 1)],
    )
    assert_rows(
        mix_sources(docs_df.limit(0), assign_cyclic_weights(docs_df.limit(0), [1])), []
    )


def test_source_mix_on_sample_data(spark, data_dir):
    documents = read_parquet_rows(data_dir, "documents")
    doc_metadata = {
        doc_id: (len(text.encode().split()), source)
        for doc_id, text, _, source, _ in documents
    }
    rows = collect_rows(queries.source_mix(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, size) for doc_id, (size, _) in doc_metadata.items()
    )
    targets = {doc_metadata[doc_id][1]: target for doc_id, _, _, target, *_ in rows}
    total_size = sum(size for size, _ in doc_metadata.values())
    assert sum(targets.values()) == pytest.approx(total_size)
    assert sum(row[4] for row in rows) == pytest.approx(total_size, rel=0.1)
    for _, size, source_size, target, sampled_size, copies in rows:
        assert sampled_size == size * copies and abs(copies - target / source_size) < 1
    assert_rows(queries.source_mix(spark, data_dir), rows)
