import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from readmeter.llm import overlap, queries
from readmeter.llm.bagminhash import build_shingle_bags, compute_signatures
from readmeter.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

MEMBER_SCHEMA = "cell long, doc_id long, weight long"
TOKEN_SET_SCHEMA = "doc_id long, tokens array<long>"


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def expected_clusters(ids, edges):
    clusters = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(cluster), len(cluster)) for doc_id, cluster in clusters.items()
    ]


def brute_force(docs):
    bags = {doc_id: count_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidates
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
    ]
    return expected_clusters(bags, similar_pairs)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 100, "b": 7, "c": 1, "d": 1}, {"a": 37, "b": 20, "c": 1, "e": 2}),
        (
            {f"w{n}": 1 for n in range(900)},
            {f"w{n}": 1 + n % 2 for n in range(100, 1000)},
        ),
        ({"a": 5000}, {"a": 4097}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    one, other = Counter(one), Counter(other)
    signatures = compute_signatures(
        build_shingle_bags(
            pa.array([" ".join(bag.elements()) for bag in (one, other)]), 1
        ),
        8192,
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        (one & other).total() / (one | other).total(), abs=0.02
    )


def test_signature_is_independent_of_batch_and_sampling_cutoff():
    texts = pa.array(["a", None, "b c " * 70, random_text(random.Random(1), 300)])
    batched = compute_signatures(build_shingle_bags(texts, 5), 64)
    for row in range(len(texts)):
        for cutoff in (0.01, 5):
            assert np.array_equal(
                compute_signatures(
                    build_shingle_bags(texts[row : row + 1], 5), 64, cutoff
                )[0],
                batched[row],
            )


def test_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    words = [f"w{n}" for n in range(104)]
    texts = [
        words,
        words[:84],
        [f"v{n}" for n in range(104)],
        [f"v{n}" for n in range(83)],
        ["a"] * 50,
        ["a"] * 25,
    ]
    texts += [["Too", "\n short"], ["too", "short"], ["too"]]
    clusters_df = near_duplicate_classes(table(spark, enumerate(map(" ".join, texts))))
    assert [row[1] for row in sorted(collect_rows(clusters_df))] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        8,
    ]


def test_skewed_buckets_match_brute_force(spark, large_data_plans, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_MEMBERS", 8)
    rng = random.Random(2)
    original = random_text(rng, 150)
    passage = random_text(rng, 90)
    chain = [random_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        apply_random_edits(rng, original, rng.randrange(6)) for _ in range(90)
    ] + chain
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 60))}" for _ in range(60)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows(near_duplicate_classes(table(spark, docs)), brute_force(docs))


def test_outlier_members_are_compared_with_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_MEMBERS", 4)
    rng = random.Random(3)
    sets = {
        doc_id: set(rng.sample(range(16), rng.randint(9, 10))) for doc_id in range(70)
    }
    members_df = table(
        spark,
        [(0, doc_id, len(tokens)) for doc_id, tokens in sets.items()],
        MEMBER_SCHEMA,
    )
    edges_df = overlap.find_verified_edges(
        members_df,
        table(
            spark, [(n, list(tokens)) for n, tokens in sets.items()], TOKEN_SET_SCHEMA
        ),
        0.8,
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert similar_pairs and expected_clusters(
        sets, collect_rows(edges_df)
    ) == expected_clusters(sets, similar_pairs)


def test_shared_passage_alone_produces_no_candidates(spark):
    sets = [
        (n, [*range(100), *range(1000 * n, 1000 * n + 15 + n % 40)])
        for n in range(1, 600)
    ]
    assert overlap._build_candidate_groups(
        table(spark, sets, TOKEN_SET_SCHEMA), 0.8
    ).isEmpty()


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 150_000)
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "same"),
        (None, "same"),
        (5, "same"),
        (7, long_text),
    ]
    docs_df = table(
        spark,
        [
            *expected,
            (5, "same"),
            (6, "SAME"),
            (6, "other"),
            (8, apply_random_edits(rng, long_text, 900)),
        ],
    )
    extra_columns = ("node", "chosen", "rows", "_key", "a.b")
    assert_rows(
        drop_near_duplicates(with_conflicting_columns(docs_df, *extra_columns)),
        [(*row, *["extra"] * 5) for row in expected],
    )


def test_empty_table_returns_no_clusters(spark):
    assert_rows(near_duplicate_classes(table(spark, [])), [])


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = [
        (*row, row[0] != row[1])
        for row in brute_force(
            [row[:2] for row in read_parquet_rows(data_dir, "documents")]
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.near_duplicates(spark, data_dir), expected)
