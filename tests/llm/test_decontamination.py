"""Tests for detecting verbatim and re-parameterised benchmark items. All questions are synthetic."""

import random

from streamlens.llm import decontamination
from streamlens.llm.decontamination import drop_contaminated, detect_contamination
from streamlens.llm.tables import BENCHMARK
from streamlens.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    WORD,
    tokenize_literal_and_template,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

QUESTION_TEMPLATE = "{0} walks {3} to the mill and hands {1} {4} ripe pears. How far must {2} still walk before the evening?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alba", "Timo", "Alba", "3.5 km", "12")


def collect_leaks(spark, texts, items):
    result = detect_contamination(
        documents(spark, enumerate(texts)),
        make_df(spark, BENCHMARK.schema, list(enumerate(items))),
    )
    rows = result.orderBy("doc_id").collect()
    assert all(row.contaminated == bool(row.leaks) for row in rows)
    return [list(map(tuple, row.leaks)) for row in rows]


def test_template_tokenization_assigns_slot_types():
    _, template = tokenize_literal_and_template(
        ["If Mary Ann ran 1,200m in twenty-five minutes, a second 7", "km"]
    )
    assert template.types.tolist() == [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        NUMBER,
        WORD,
    ]
    assert template.bounds.tolist() == [0, 11, 12]


def test_detects_only_consistent_parameter_substitutions(spark):
    consistent_variant = QUESTION_TEMPLATE.format(
        "Rosa Lin", "Ivo", "Rosa Lin", "eight miles", "1,000"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Rosa", "Ivo", "Nell", "8 miles", "9"
    )
    expected = {
        BENCHMARK_ITEM: [(0, 1.0, 0)],
        BENCHMARK_ITEM.upper().replace(" ", " *\n"): [(0, 1.0, 0)],
        consistent_variant: [(0, 1.0, 6)],
        f"{inconsistent_variant} {consistent_variant}": [(0, 1.0, 6)],
        inconsistent_variant: [],
        QUESTION_TEMPLATE.format("Rosa", "Rosa", "Rosa", "8 miles", "9"): [],
        "Alba walks 3.5 km to school, while Timo eats 12 ripe pears before the evening.": [],
    }
    texts = [
        f"{generate_text(1, 30)}. {text} {generate_text(2, 30)}" for text in expected
    ]
    assert (
        dict(zip(expected, collect_leaks(spark, texts, [BENCHMARK_ITEM]))) == expected
    )


def test_verbatim_detection_matches_brute_force(spark):
    rng = random.Random(2)
    items = [generate_text(seed, rng.randint(2, 40)).split() for seed in range(60)]
    texts = []
    for doc_id in range(400):
        item = rng.choice(items)
        excerpt = item[rng.choice([0, rng.randrange(len(item))]) :][
            : rng.choice([7, 12, 13, 40])
        ]
        texts.append(
            f"{generate_text(f'before {doc_id}', 20)} {' '.join(excerpt)} {generate_text(f'after {doc_id}', 20)}"
        )

    def has_ngram_overlap(text, item):
        size = min(len(item), 13)
        return size >= 4 and any(
            f" {' '.join(item[start : start + size])} " in text
            for start in range(len(item) - size + 1)
        )

    actual = collect_leaks(spark, texts, list(map(" ".join, items)))
    expected = [
        [item_id for item_id, item in enumerate(items) if has_ngram_overlap(text, item)]
        for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < 300
    assert [[leak[0] for leak in leaks] for leaks in actual] == expected


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []
    original_join = decontamination._matching_windows

    def counting_join(*args):
        matches = original_join(*args)
        join_row_counts.append(matches.count())
        return matches

    monkeypatch.setattr(decontamination, "_matching_windows", counting_join)
    phrase = generate_text("stock", 12)
    items = [
        f"{phrase} {generate_text(seed, 10, 'pqrstuvwxyz')}" for seed in range(300)
    ]
    # The last text reaches the minimum overlap with one item, but only if the common phrase is included.
    texts = [f"{phrase} {generate_text(seed, 30)}" for seed in range(300)] + [
        " ".join(items[7].split()[:13])
    ]
    assert collect_leaks(spark, texts, items) == [[]] * 300 + [[(7, 13 / 22, 0)]]
    assert join_row_counts[0] < 100


def test_shared_passage_at_minimum_length_matches_all_its_items(spark):
    passage = generate_text("shared", 13)
    items = [f"{passage} {generate_text(seed, 7)}" for seed in range(5)] + [
        " ".join(passage.split()[:9])
    ]
    assert collect_leaks(spark, [passage], items) == [
        [(item_id, 13 / 20, 0) for item_id in range(5)] + [(5, 1.0, 0)]
    ]


def test_handles_edge_case_rows(spark):
    items = [
        (5, BENCHMARK_ITEM),
        (5, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (None, "la " * 40),
        (6, None),
        (7, ""),
        (8, "yes"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, "yes"),
        (3, BENCHMARK_ITEM),
        (None, "la " * 500),
        (None, "clean"),
    ]
    rows += [
        (4, BENCHMARK_ITEM[:40]),
        (5, BENCHMARK_ITEM[40:72]),
        (6, f"{generate_text(0, 100_000)} {BENCHMARK_ITEM}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "leaks", "contaminated")
    benchmark = make_df(spark, BENCHMARK.schema, items)
    contaminated_docs = detect_contamination(docs, benchmark).filter("contaminated")
    assert collect_rows(contaminated_docs, "doc_id", "leaks.item_id") == [
        (None, [None]),
        (3, [4]),
        (6, [4]),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_conflicting_columns_preserved(clean_docs.toArrow())
    assert [doc_id for (doc_id,) in collect_rows(clean_docs, "doc_id")] == [
        None,
        1,
        2,
        3,
        3,
        4,
        5,
    ]


def test_handles_empty_input(spark):
    assert collect_leaks(spark, [BENCHMARK_ITEM], []) == [[]]
    assert collect_leaks(spark, [None], [None]) == [[]]
    assert collect_leaks(spark, [], [BENCHMARK_ITEM]) == []
