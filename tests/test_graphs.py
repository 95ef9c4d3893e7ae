import random
import re
from collections import Counter

import numpy as np
import pytest

from readmeter import plans
from readmeter.operators import graphs, skew
from readmeter.operators.graphs import (
    detect_communities,
    connected_components,
    page_rank,
)
from readmeter.operators.skew import MIN_PIECE_ROWS, MIN_PIECE_ROWS_SETTING
from readmeter.plans.relations import NEXT_DOCUMENT_FLOWS_SQL
from readmeter.session import override_config
from tests.brute_force import group_by
from tests.compare import assert_rows, connect_duckdb, get_executed_plan, collect_rows
from tests.made_up import make_df, make_uuid


def load_documents_and_transitions(data_dir):
    with connect_duckdb(data_dir) as conn:
        documents = [
            row[0]
            for row in conn.sql(
                "SELECT DISTINCT document_id FROM visit_archive"
            ).fetchall()
        ]
        return documents, [
            row[:3] for row in conn.sql(NEXT_DOCUMENT_FLOWS_SQL).fetchall()
        ]


def solve_exact_page_rank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def assert_ranks(scores, expected):
    assert len(scores) == len(expected)
    assert dict(scores) == pytest.approx(expected, rel=0.001)
    assert sum(score for _, score in scores) == pytest.approx(1)


@pytest.mark.parametrize("hub_degree", [8, MIN_PIECE_ROWS])
def test_connected_components_on_chain_star_and_cycle(spark, hub_degree):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (401, 402),
        (402, 400),
        (400, 401),
    ]
    edges += [(401, 402), (450, 450)]
    expected = [(node, 0, 300) for node in chain] + [
        (node, 500, 201) for node in [999, *range(500, 700)]
    ]
    expected += [(node, 400, 3) for node in (400, 401, 402)]
    with override_config(spark, {MIN_PIECE_ROWS_SETTING: str(hub_degree)}):
        assert_rows(
            connected_components(make_df(spark, edges, "a int, b int")), expected
        )


def test_page_rank_handles_spider_trap_dangling_and_isolated_nodes(spark):
    nodes = list(range(12))
    edges = [
        (0, 1, 5),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 9),
        *((node + 1, node, 1) for node in range(4, 10)),
        (4, 2, 2),
    ]
    scores = page_rank(
        make_df(spark, zip(nodes), "node int"),
        make_df(spark, edges, "source int, target int, weight int"),
    )
    assert_ranks(collect_rows(scores), solve_exact_page_rank(nodes, edges))


def test_document_rank_matches_exact_solution(spark, data_dir):
    assert_ranks(
        collect_rows(plans.document_rank(spark, data_dir)),
        solve_exact_page_rank(*load_documents_and_transitions(data_dir)),
    )


def test_detects_loosely_connected_cliques_as_communities(spark):
    edges = [(a, b, 3) for a in range(24) for b in range(a) if a // 6 == b // 6] + [
        (0, 7, 1),
        (8, 13, 1),
        (30, 31, 1),
    ]
    expected = [(node, node // 6 * 6) for node in [*range(24), 30, 31]]
    assert_rows(
        detect_communities(make_df(spark, edges, "a int, b int, weight int")), expected
    )


def assert_detects_two_triangles(spark):
    edges = [
        (make_uuid(a), make_uuid(b), 1)
        for a, b in [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 3), (5, 5)]
    ]
    expected = [(make_uuid(node), make_uuid(node // 3 * 3)) for node in range(6)]
    assert_rows(
        detect_communities(make_df(spark, edges, "a string, b string, weight int")),
        expected,
    )


def test_community_iterations_do_not_shuffle_edges(spark, monkeypatch):
    iteration_plans = []
    original_materialise = graphs.materialise

    def materialise_spy(rows):
        if "wanted" in rows.columns:
            iteration_plans.append(get_executed_plan(rows))
        return original_materialise(rows)

    monkeypatch.setattr(graphs, "materialise", materialise_spy)
    assert_detects_two_triangles(spark)
    assert iteration_plans and not any(
        re.search(r"Exchange hashpartitioning\((node|other).*ENSURE_REQ", plan)
        for plan in iteration_plans
    )


def test_detects_communities_above_broadcast_limit(spark, monkeypatch):
    for module in (graphs, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)
    assert_detects_two_triangles(spark)


def test_document_communities_have_high_modularity(spark, data_dir):
    documents, transitions = load_documents_and_transitions(data_dir)
    rows = collect_rows(plans.document_communities(spark, data_dir))
    community = dict(rows)
    assert sorted(document for document, _ in rows) == sorted(documents)
    assert all(
        label == min(members)
        for label, members in group_by(documents, community.get).items()
    )

    total_weight = sum(count for *_, count in transitions)
    community_degrees = Counter()
    for source, target, count in transitions:
        community_degrees[community[source]] += count
        community_degrees[community[target]] += count
    internal_weight = sum(
        count
        for source, target, count in transitions
        if community[source] == community[target]
    )
    assert (
        internal_weight / total_weight
        - sum((degree / total_weight / 2) ** 2 for degree in community_degrees.values())
        >= 0.5
    )
