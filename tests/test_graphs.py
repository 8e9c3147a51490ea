"""Compare connected components, forest roots and Markov removal effects with brute-force implementations."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from afterclick.operators import graph, markov
from afterclick.plain_sql import plain_sql
from afterclick.reports.campaigns import campaign_removal_effects
from tests.comparing import run_duckdb, sort_rows


def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, monkeypatch
):
    rng = Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 700)]
    chain = nodes[:300]
    star = nodes[300:500]
    other_nodes = nodes[500:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *(tuple(rng.sample(other_nodes, 2)) for _ in range(110)),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    # Use tiny chunks so that no task can contract much of the graph locally.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 2)
    result = graph.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert sort_rows(result) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_finds_roots_of_deep_forest(spark):
    rng = Random(4)
    parents = {node: node - rng.choice([1, 1, 2]) for node in range(2, 600)}

    def find_root_and_depth(node):
        depth = 0
        while node in parents:
            node, depth = parents[node], depth + 1
        return node, depth

    result = graph.find_forest_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert sort_rows(result) == [
        (node, parent, *find_root_and_depth(node)) for node, parent in parents.items()
    ]


def test_find_forest_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graph.find_forest_roots(
            spark.createDataFrame(
                [(1, 2), (2, 3), (3, 1), (5, 4)], "node int, parent int"
            )
        )


def reference_conversion_probability(paths, removed_campaign=None):
    """Solve the Markov chain from scratch, redirecting transitions into the removed campaign to the failure state."""
    states = {
        state: index
        for index, state in enumerate(dict.fromkeys(["success", *sum(paths, [])]))
    }
    counts = np.zeros((len(states), len(states)))
    for path in paths:
        for src, dst in pairwise(path):
            counts[
                states[src], states["failure" if dst == removed_campaign else dst]
            ] += 1
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.linalg.solve(
        np.eye(len(states)) - transition_matrix, np.eye(len(states))[0]
    )[states["start"]]


@pytest.mark.parametrize(
    ("data", "block_size"),
    [("awkward_data", 1000), ("awkward_data", 2), ("empty_data", 1000)],
)
def test_removal_effects_match_reference_solver(
    spark, request, monkeypatch, data, block_size
):
    data_dir = request.getfixturevalue(data)
    statement = plain_sql(campaign_removal_effects, "campaign_paths")
    journeys = defaultdict(list)
    for user, activated, _, campaign in run_duckdb(data_dir, statement).fetchall():
        journeys[user, activated].append(campaign)
    paths = [
        ["start", *steps, "success" if activated else "failure"]
        for (_, activated), steps in journeys.items()
    ]
    campaigns = sorted({campaign for steps in journeys.values() for campaign in steps})

    monkeypatch.setattr(markov, "_BLOCK_SIZE", block_size)
    assert sort_rows(campaign_removal_effects(spark, data_dir)) == [
        (
            campaign,
            pytest.approx(reference_conversion_probability(paths)),
            pytest.approx(reference_conversion_probability(paths, campaign)),
        )
        for campaign in campaigns
    ]
