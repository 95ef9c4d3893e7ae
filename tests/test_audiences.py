import random
from fractions import Fraction
from itertools import combinations

import pytest

from readmeter import plans
from readmeter.operators import audiences
from readmeter.operators.audiences import (
    find_overlapping_audiences,
    find_similar_audiences,
)
from tests.brute_force import group_by
from tests.compare import assert_rows, connect_duckdb, collect_rows
from tests.made_up import make_df

SCHEMA = "document_id string, user_id string"


def expected_overlaps(reads):
    readers = {
        document: {user for _, user in rows}
        for document, rows in group_by(reads, lambda row: row[0]).items()
    }
    for a, b in combinations(sorted(readers), 2):
        shared = len(readers[a] & readers[b])
        yield a, b, len(readers[a]), len(readers[b]), shared, Fraction(
            shared, len(readers[a] | readers[b])
        )


def assert_similarity_within_tolerance(actual_rows, reads):
    exact = {
        (a, b): float(jaccard)
        for a, b, *sizes, _, jaccard in expected_overlaps(reads)
        if min(sizes) >= 10
    }
    estimates = {(a, b): similarity for a, b, similarity in actual_rows}
    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.15}
    assert len(estimates) == len(actual_rows)
    assert len(similar_pairs & estimates.keys()) >= 0.97 * len(similar_pairs) > 0
    assert all(
        exact[pair] >= 0.05 and abs(exact[pair] - estimate) <= 0.05
        for pair, estimate in estimates.items()
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"),
    [(3, Fraction(1, 20)), (1, Fraction(1, 4)), (5, Fraction(1))],
)
def test_overlaps_are_exact_despite_crawlers(
    spark, small_pieces, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(audiences, "TILE_SIDE", 4)
    monkeypatch.setattr(audiences, "MAX_HEAD_BREADTH", 12)
    rng = random.Random(4)
    reads = [
        (
            f"d{document}",
            f"u{rng.randrange(20 * (document % 3), 400, 1 + document % 7)}",
        )
        for document in range(70)
        for _ in range(rng.choice([1, 3, 10, 40, 200]))
    ]
    reads += [
        (f"d{document}", f"crawler{crawler}")
        for crawler in range(4)
        for document in range(crawler * 9, 70)
    ]
    reads += [
        (document, f"u{user}") for document in ("twin1", "twin2") for user in range(6)
    ]
    expected = [
        (*pair, shared, float(jaccard))
        for *pair, shared, jaccard in expected_overlaps(reads)
        if shared >= min_shared and jaccard >= min_jaccard
    ]
    assert expected
    assert_rows(
        find_overlapping_audiences(
            make_df(spark, reads, SCHEMA), min_shared, min_jaccard
        ),
        expected,
    )


@pytest.mark.parametrize("search", [find_overlapping_audiences, find_similar_audiences])
def test_site_wide_crawlers_do_not_inflate_candidate_pairs(spark, monkeypatch, search):
    candidate_dfs = []
    build_candidates = audiences._meetings
    monkeypatch.setattr(
        audiences,
        "_meetings",
        lambda *args: candidate_dfs.append(build_candidates(*args))
        or candidate_dfs[-1],
    )
    reads = []
    for n_documents, n_readers, n_crawlers in (
        (5000, 40, 3),
        (1000, 120, 10),
        (300, 200, 15),
    ):
        for document in range(n_documents):
            # The first two documents of each site have identical audiences.
            human_readers = [
                f"{n_readers}.{max(document, 1)}.{user}"
                for user in range(n_readers - n_crawlers)
            ]
            reads += [
                (f"{n_readers}.{document}", user)
                for user in (
                    *human_readers,
                    *(f"{n_readers}.c{n}" for n in range(n_crawlers)),
                )
            ]
    pairs_df = search(make_df(spark, reads, SCHEMA)).select("document_a", "document_b")
    assert_rows(
        pairs_df, [(f"{n_readers}.0", f"{n_readers}.1") for n_readers in (40, 120, 200)]
    )
    assert candidate_dfs[0].count() <= 40 + 120 + 200


def test_finds_small_audience_contained_in_large_audience(spark):
    reads = [
        (f"large{pair:02}", f"u{pair}.{user}")
        for pair in range(60)
        for user in range(1300)
    ]
    reads += [
        (f"small{pair:02}", f"u{pair}.{user}")
        for pair in range(60)
        for user in range(200)
    ]
    assert_similarity_within_tolerance(
        collect_rows(find_similar_audiences(make_df(spark, reads, SCHEMA))), reads
    )


def test_similarity_is_within_tolerance_for_large_audiences(spark):
    reads = [
        (f"d{step:02}", f"u{user}")
        for step in range(20)
        for user in range(step * 1000, step * 1300 + 5000)
    ]
    assert_similarity_within_tolerance(
        collect_rows(find_similar_audiences(make_df(spark, reads, SCHEMA))), reads
    )


def test_similarity_is_within_tolerance_for_visit_archive(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        reads = conn.sql("SELECT document_id, user_id FROM visit_archive").fetchall()
    assert_similarity_within_tolerance(
        collect_rows(plans.approx_similar_audiences(spark, data_dir)), reads
    )
