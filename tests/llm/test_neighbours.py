"""Tests for Hilbert keys against the curve's definition and nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from streamlens.llm import neighbours
from streamlens.llm.curves import hilbert_keys
from streamlens.llm.neighbours import nearest_neighbours
from streamlens.llm.tables import EMBEDDINGS
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def search_neighbours(spark, rows, query_filter="true", **options):
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS.schema), "point", "score", "copy"
    )
    return collect_rows(
        nearest_neighbours(vectors, vectors.filter(query_filter), **options).drop(
            "sampled_recall"
        )
    )


@pytest.mark.parametrize("kind", ["clustered", "shapeless"])
def test_recall_against_brute_force(spark, monkeypatch, kind):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4_000, 24))
    if kind == "clustered":
        vectors = 0.1 * vectors + vectors[rng.integers(0, 100, len(vectors))]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    else:
        vectors *= rng.lognormal(0, 0.4, (len(vectors), 1))
    windows = []
    measure_window = neighbours._measure_window
    monkeypatch.setattr(neighbours, "MEASURED_QUERIES", 100)
    monkeypatch.setattr(
        neighbours,
        "_measure_window",
        lambda *args: windows.append(measure_window(*args)) or windows[0],
    )
    actual = search_neighbours(
        spark, list(enumerate(vectors.tolist())), "vec_id % 10 = 0", k=10, block_rows=16
    )

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4_000, 10)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert [row[:2] for row in actual] == list(
        product(range(0, 4_000, 10), range(1, 11))
    )
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.93 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [scores[query_id, vec_id] for query_id, _, vec_id, _ in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    assert kind == "shapeless" or windows[0][0] < 20


def test_breaks_ties_between_identical_vectors_by_id(spark):
    rows = [
        (vec_id, [1.0, 0.0] if vec_id % 3 else [0.5, vec_id / 9_000])
        for vec_id in range(3_000)
    ]
    actual = search_neighbours(spark, rows, "vec_id IN (2, 2999)", k=3, block_rows=8)
    expected = {2: [1, 4, 5], 2_999: [1, 2, 4]}
    assert actual == [
        (query_id, rank, vec_id, 1.0)
        for query_id in expected
        for rank, vec_id in enumerate(expected[query_id], 1)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
    ]
    rows += [(2, [3.0]), (3, [-1.0, 2.0, 7.0])]
    assert search_neighbours(spark, rows) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 3.0)],
        *[(2, 1, 1, 3.0), (2, 2, 3, -3.0)],
        *[(3, 1, 1, 3.0), (3, 2, 2, -3.0)],
    ]


@pytest.mark.parametrize(
    "rows, queries", [([], "true"), ([(1, [1.0])], "true"), ([(1, [1.0])], "false")]
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows, queries):
    assert search_neighbours(spark, rows, queries) == []
