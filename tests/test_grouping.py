"""Tests for the Jaccard self-join, connected components and fault attribution against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from streamlens.operators import overlap
from streamlens.operators.components import connected_components
from streamlens.plans.downloads.diagnosis import (
    attribute_faults,
    co_failing_package_groups,
)
from streamlens.session import scoped_settings
from streamlens.sources.tables import ACCESS_LINES
from tests.support import make_df, make_log_line, collect_rows, store

SETS_SCHEMA = "name bigint, elements array<bigint>"


@pytest.mark.parametrize("min_jaccard", [Fraction(1, 10), Fraction(1, 2)])
def test_jaccard_self_join_matches_brute_force(spark, monkeypatch, min_jaccard):
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", 7)
    rng, sets = random.Random(4), []
    for size in rng.choices([1, 2, 3, 4, 10, 20, 21, 31, 32, 33, 40, 90], k=300):
        sets.append(set(rng.sample(range(rng.choice([size + 5, 150])), size)))
    expected = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if len(left_set & right_set) >= max(2, min_jaccard * len(left_set | right_set))
    ]
    pairs_df = overlap.jaccard_self_join(
        spark.createDataFrame(list(enumerate(map(list, sets))), SETS_SCHEMA),
        min_jaccard,
    )
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_global_outage_avoids_pairwise_comparison(spark, tmp_path):
    count = 20_000
    windows = {f"same-{i:05}": [0, 1] for i in range(count)}
    windows |= {f"lone-{i}": [0, 2 + i] for i in range(count)}
    failures = [
        (start * 10_000, None, make_log_line(package, 503))
        for package in windows
        for start in windows[package] * 2
    ]
    data_dir = store(
        tmp_path,
        ACCESS_LINES,
        [(seq, *failure) for seq, failure in enumerate(failures)],
    )
    expected = [
        (f"same-{i:05}", "same-00000", count, count - 1, 2) for i in range(count)
    ]
    assert collect_rows(co_failing_package_groups(spark, data_dir)) == expected


def test_groups_packages_differing_only_in_unshared_windows(spark, tmp_path):
    count = 20_000
    windows = {f"p{i:05}": [0, 1, 2, 100 + i] for i in range(count)}
    # These two packages fall below the Jaccard threshold with each other, but meet it with every other package.
    windows |= {f"wide{i}": [0, 1, *range(-20 * i, -20 * i + 14)] for i in (1, 2)}
    failures = [
        (start * 10_000, None, make_log_line(package, 503))
        for package in windows
        for start in windows[package] * 2
    ]
    data_dir = store(
        tmp_path,
        ACCESS_LINES,
        [(seq, *failure) for seq, failure in enumerate(failures)],
    )
    expected = [(f"p{i:05}", "p00000", count + 2, count + 1, 4) for i in range(count)]
    expected += [(f"wide{i}", "p00000", count + 2, count, 16) for i in (1, 2)]
    assert collect_rows(co_failing_package_groups(spark, data_dir)) == expected


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 1_200)
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:900]
    sparse_nodes = nodes[900:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [rng.sample(sparse_nodes, 2) for _ in range(130)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = connected_components(
            make_df(spark, "a bigint, b bigint", edges * 2).repartition(8), "a", "b"
        )
    assert collect_rows(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_attribution_recovers_injected_host_effect(spark):
    counts = [
        ("p", "good", 1000, 10),
        ("p", "bad", 1000, 50),
        ("q", "good", 400, 40),
        ("q", "bad", 1600, 800),
    ]
    counts += [("r", "new", 5, 0)]
    schema = "package string, edge_host string, downloads bigint, failure bigint"
    fitted_df = attribute_faults(make_df(spark, schema, counts))
    effects = dict(collect_rows(fitted_df, "subject", "effect"))
    assert effects["bad"] / effects["good"] == pytest.approx(5)
    assert effects["q"] * effects["good"] == pytest.approx(0.1)
    assert effects["r"] == effects["new"] == 0
