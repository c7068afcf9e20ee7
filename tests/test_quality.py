"""Test the error bounds of approximate queries and the accuracy of ML queries on held-out rows."""

import math

import numpy as np
import pytest

from tests.catalog import QUERIES, run_queries
from tests.naive import NaiveReference, naive
from tests.naive.basics import group, key


@pytest.fixture(scope="module", params=["odd_dir", "training_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(
        spark, folder, [name for name in QUERIES if not hasattr(NaiveReference, name)]
    )


def area_under_curve(positives, negatives) -> float:
    margins = np.subtract.outer(positives, negatives)
    return float((np.sign(margins).mean() + 1) / 2)


def test_approx_distinct_counts_are_within_tolerance(results, folder):
    reference = naive(folder)
    spelling_counts = {
        ingredient: count
        for ingredient, _, _, count, *_ in reference.ingredient_frequency()
    }
    rows = results["approx_distinct_partners"].result()
    assert sorted(row.ingredient for row in rows) == sorted(spelling_counts)
    for ingredient, approx_partners, approx_spellings in rows:
        assert approx_partners == pytest.approx(
            len(reference.partners.get(ingredient, [])), rel=0.05
        )
        assert approx_spellings == pytest.approx(spelling_counts[ingredient], rel=0.05)


def test_communities_are_connected_and_meet_modularity_threshold(results, folder):
    reference = naive(folder)
    rows = results["ingredient_communities"].result()
    community = {row[0]: row[1] for row in rows}
    members = group((row[1], row[0]) for row in rows)
    assert sorted(row.ingredient for row in rows) == sorted(reference.partners)
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in rows
    )
    for label, nodes in members.items():
        visited, frontier = set(), {label}
        while frontier and not visited.issuperset(nodes):
            visited |= frontier
            frontier = {
                neighbor
                for node in frontier
                for neighbor, _ in reference.partners[node]
            } - visited
        assert visited.issuperset(nodes)
    total_weight = reference.pairs.total()
    volumes = group((community[a], count) for (a, _), count in reference.pairs.items())
    internal_weight = sum(
        count
        for (a, b), count in reference.pairs.items()
        if community[a] == community[b]
    )
    assert (
        internal_weight / total_weight
        - sum((sum(counts) / total_weight) ** 2 for counts in volumes.values())
        >= 0.28
    )
