"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from streamlens.llm import chosen_path
from streamlens.llm.chosen_path import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def brute_force_classes(rows, threshold=0.8):
    tokenized_docs = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {
            " ".join(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, 1))
        }
        for tokens in tokenized_docs
    ]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            link_counts.update([left, right])
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    min_doc_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc_id, min_doc_ids[index], link_counts[index])
        for index, (doc_id, _) in enumerate(rows)
    )


def collect_classes(docs_df, **options):
    return Counter(
        collect_rows(
            cluster_near_duplicates(docs_df, **options), "doc_id", "class_id", "n_links"
        )
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(chosen_path, "BLOCK_WEIGHT", 200_000)
    rng = random.Random(1)
    base_text = generate_text("crowd", 130)
    boilerplate = generate_text("boilerplate", 70)
    texts = [
        replace_words(base_text, *rng.sample(range(130), rng.randint(0, 3)))
        for _ in range(150)
    ]
    for seed in range(90):
        text = f"{boilerplate} {generate_text(seed, 50)}"
        texts += [
            replace_words(text, *rng.sample(range(120), num_edits))
            for num_edits in range(rng.randint(1, 4))
        ]
    texts += [
        replace_words(generate_text("chain", 200), *range(0, end, 10))
        for end in range(0, 200, 30)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_classes(
        documents(spark, rows), threshold=threshold, small_bucket=8
    ) == brute_force_classes(rows, threshold)


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    text = generate_text("template", 150)
    count = 20_000
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(count)] + [
        (-1, replace_words(text, 30, 60, 90))
    ]
    assert collect_classes(documents(spark, rows)) == Counter(
        (doc_id, -1, count) for doc_id, _ in rows
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert collect_classes(documents(spark, rows)) == Counter(
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)]
    )


LONG_TEXT = generate_text("long", 80_000)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \n")],
    *[
        (4, "Two words"),
        (4, "Two words"),
        (4, "two\tWORDS"),
        (None, "two words"),
        (4, "same id"),
    ],
    *[
        (None, "no id"),
        (6, LONG_TEXT),
        (5, replace_words(LONG_TEXT, 7, 70_000)),
        (7, LONG_TEXT[:200_000]),
    ],
    *[(8, "on " * 9), (9, "on " * 90)],
]


def test_edge_case_rows_match_brute_force(spark):
    assert collect_classes(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "class_id")
    ) == brute_force_classes(EDGE_CASE_ROWS)


def test_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "class_id", "is_first"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(deduplicated_df.toArrow())
    assert [doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        4,
        4,
        5,
        7,
        8,
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert not spark.catalog.listTables(pattern="streamlens_*")
