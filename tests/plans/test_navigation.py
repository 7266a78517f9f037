"""Test the page graph jobs against an iteratively computed random walk."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from learnflow.plans.navigation import (
    page_click_depth,
    page_conversion_probability,
    page_importance,
)
from learnflow.storage import workspace
from tests.building import write_input_tables, make_page_line, records
from tests.comparing import collect_sorted_rows, run_named_query


def build_transition_count_matrix(transitions, pages):
    counts = pd.crosstab(transitions.page_id, transitions.next_page_id)
    return counts.reindex(index=pages, columns=pages, fill_value=0).to_numpy(float)


def test_importance_matches_random_walk_stationary_distribution(spark, mixed_dir):
    transitions = run_named_query("jumps", mixed_dir)
    pages = sorted(
        page for page in {*transitions.page_id, *transitions.next_page_id} if page > 0
    )
    weights = build_transition_count_matrix(transitions, pages)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(pages)
    stationary_probs = np.linalg.matrix_power(transition_matrix, 512)[0]

    assert dict(
        collect_sorted_rows(page_importance(spark, mixed_dir))
    ) == pytest.approx(dict(zip(pages, stationary_probs, strict=True)), rel=1e-9)


def test_conversion_matches_order_page_absorption_probability(spark, mixed_dir):
    transitions = run_named_query("jumps", mixed_dir).query("page_id > 0")
    outgoing_counts = transitions.page_id.value_counts().sort_index()
    transition_matrix = (
        build_transition_count_matrix(transitions, outgoing_counts.index)
        / outgoing_counts.to_numpy()[:, None]
    )
    is_order_page = outgoing_counts.index == 3
    transition_matrix[is_order_page] = is_order_page
    absorption_probs = np.linalg.matrix_power(transition_matrix, 2**14) @ is_order_page

    assert collect_sorted_rows(page_conversion_probability(spark, mixed_dir)) == [
        (page, n_transitions, pytest.approx(prob, rel=1e-9, abs=0))
        for (page, n_transitions), prob in zip(
            outgoing_counts.items(), absorption_probs, strict=True
        )
    ]
    assert 0 in absorption_probs


CHAIN = range(1000, 3500)
SPOKES = range(100, 398)
LOOP = range(50, 57)
# The home page is a hub that also links to a closed cycle and to a chain ending at the order page.
SITE_EDGES = [
    *[(1, page) for page in (*SPOKES, CHAIN[0], LOOP[0])],
    *[(page, 1) for page in SPOKES],
    *zip(CHAIN, [*CHAIN[1:], 3], strict=True),
    *zip(LOOP, [*LOOP[1:], LOOP[0]], strict=True),
]


@pytest.fixture
def deep_site(tmp_path, monkeypatch):
    """Yield a data directory for ``SITE_EDGES``, then assert fewer than 40 materialisations."""
    materialised_spy = Mock(wraps=workspace.materialised)
    monkeypatch.setattr(workspace, "materialised", materialised_spy)
    yield write_input_tables(
        tmp_path, page_log=records(make_page_line(0, *edge) for edge in SITE_EDGES)
    )
    assert materialised_spy.call_count < 40


def test_importance_with_chain_cycle_and_hub(spark, deep_site):
    pages, endpoint_indices = np.unique(SITE_EDGES, return_inverse=True)
    source, target = endpoint_indices.reshape(-1, 2).T
    scores = np.ones(len(pages))
    for _ in range(300):
        scores = 1 + 0.85 * np.bincount(
            target, scores[source] / np.bincount(source)[source]
        )
    expected = dict(zip(pages, scores / scores.sum(), strict=True))
    assert dict(
        collect_sorted_rows(page_importance(spark, deep_site))
    ) == pytest.approx(expected, rel=1e-9)


def test_conversion_with_chain_cycle_and_hub(spark, deep_site):
    result_df = page_conversion_probability(spark, deep_site).select(
        "page_id", "p_order"
    )
    expected = dict.fromkeys([1, *SPOKES], 0.5) | dict.fromkeys(CHAIN, 1)
    assert dict(collect_sorted_rows(result_df)) == pytest.approx(
        expected | dict.fromkeys(LOOP, 0), rel=1e-9, abs=0
    )


def test_click_depth_with_chain_cycle_and_hub(spark, deep_site):
    expected = [(1, 0, None)]
    for path in [[*CHAIN, 3], LOOP, *[[page] for page in SPOKES]]:
        expected += zip(path, range(1, len(path) + 1), [1, *path[:-1]], strict=True)
    assert collect_sorted_rows(page_click_depth(spark, deep_site)) == sorted(expected)
