import numpy as np
import pytest

from learnflow.operators import fixed_point
from learnflow.operators.components import connected_components
from learnflow.operators.graphs import shortest_path_lengths, solve_linear
from learnflow.session import session_defaults
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def test_random_walk_with_low_exit_probability_converges_quickly(monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_ITERATIONS", 15)
    weights = np.random.default_rng(8).random((6, 6))
    weights *= 0.999 / weights.sum(axis=1, keepdims=True)
    edges = [
        (node, source, weight) for (node, source), weight in np.ndenumerate(weights)
    ]
    cycle_edges = [(6, 7, 1.0), (7, 6, 1.0)]
    dangling_edges = [(0, 99, 0.001)]
    rhs = [1.0, 0, 0, 0, 0, 0]

    solution = solve_linear(
        make_df("node int, given double", enumerate([*rhs, 0, 0])),
        make_df(
            "node int, source int, weight double", edges + cycle_edges + dangling_edges
        ),
        1e-11,
    )

    actual = [value for _, value in collect_sorted_rows(solution)]
    assert actual[:6] == pytest.approx(
        np.linalg.solve(np.eye(6) - weights, rhs), rel=1e-7
    )
    assert actual[6:] == [0, 0]


def test_shortest_path_lengths_respect_edge_direction():
    edges = [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 6),
        (1, 4),
        (6, 0),
        (7, 0),
        (8, 8),
    ]
    nodes = make_df(
        "node int, is_start boolean", [(node, node == 0) for node in range(9)]
    )
    distances = shortest_path_lengths(nodes, make_df("source int, node int", edges))
    assert [distance for _, distance in collect_sorted_rows(distances)] == [
        0,
        1,
        2,
        3,
        2,
        3,
        4,
        None,
        None,
    ]


def test_symmetric_random_walk_on_long_chain_converges_quickly(monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_ITERATIONS", 3)
    nodes = make_df(
        "node int, given double", [(node, float(node == 3000)) for node in range(3001)]
    )
    edges = [(node, node + step, 0.5) for node in range(1, 3000) for step in (-1, 1)]
    solution = solve_linear(
        nodes, make_df("node int, source int, weight double", edges), 1e-12
    )
    assert [value for _, value in collect_sorted_rows(solution)] == pytest.approx(
        np.linspace(0, 1, 3001)
    )


@pytest.mark.parametrize("edges_per_batch", ["10000", "5"])
def test_connected_components_handles_long_chains_and_stars(spark, edges_per_batch):
    chain = [(n, n + 1) for n in range(-40, 40)]
    star = [(100, n) for n in range(101, 160)]
    edges = make_df(
        "a bigint, b bigint", [*chain, *star, *star, (200, 201), (201, 200), (300, 300)]
    )
    with session_defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        labels = connected_components(edges)
    nodes_by_component = {}
    for node, component in collect_sorted_rows(labels):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-40, 41)),
        list(range(100, 160)),
        [200, 201],
    ]


def test_raises_when_fixed_point_iteration_does_not_converge(monkeypatch):
    monkeypatch.setattr(fixed_point, "MAX_ITERATIONS", 2)

    def increment_values(df):
        return df.selectExpr("node", "value + 1 AS value")

    with pytest.raises(ArithmeticError, match="still move"):
        fixed_point.solve_fixed_point(
            make_df("node int, value double", [(1, 0.0)]), increment_values, 1e-9
        )
