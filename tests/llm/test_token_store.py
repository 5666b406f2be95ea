"""Tests for the token store, using the tokenizer's own output as the reference."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlens.llm.encoder import worker_encoder
from streamlens.llm.perfect_hash import PerfectHash
from streamlens.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import documents, generate_text, with_conflicting_columns
from tests.support import make_df, collect_rows

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_TOKENIZER = f"{TOKENIZERS}/word_bpe_49k.json"
BYTE_TOKENIZER = f"{TOKENIZERS}/byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [" ", "\n\x0b", "\x1c", "Σ", "\u0301", "'s", "<|endoftext|>"]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) < count / 2 + 200


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.zeros((2, 2), np.uint64))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encode_by_word_matches_full_text_encoding(texts):
    encoder = worker_encoder(Path(WORD_TOKENIZER).read_text())
    texts = pa.array(["skipped", *texts])[1:]
    assert all(
        map(np.array_equal, encoder.encode_by_word(texts), encoder.encode(texts))
    )


@pytest.mark.parametrize(
    "tokenizer, end_id, by_word",
    [(WORD_TOKENIZER, 1, True), (BYTE_TOKENIZER, 70_000, False)],
)
def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer, end_id, by_word):
    rows = [
        (-(2**63), "first"),
        (0, None),
        (1, ""),
        (2, "It's Twice"),
        (2, "It's Twice"),
        (2, "another 雾 text"),
    ]
    rows += [
        (3, generate_text(0, 60_000)),
        *((doc_id, generate_text(doc_id, 9)) for doc_id in range(10, 200)),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "copy", "part", "shard"
    )
    write_token_store(
        docs_df,
        f"file:{tmp_path}/a store",
        tokenizer,
        end_id,
        shards=3,
        by_word=by_word,
    )
    store = TokenStore.open(f"{tmp_path}/a store")
    encoder = Tokenizer.from_file(tokenizer)
    expected = [
        [*encoder.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]

    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("a store/shards/*"))
    )
    assert np.frombuffer(shard_bytes, "<u2" if end_id == 1 else "<u4").tolist() == [
        token for ids in expected for token in ids
    ]
    stored_rows = store.read(spark).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()
    assert [
        store.get(row.doc_id, row["copy"]).tolist() for row in stored_rows
    ] == expected

    missing_keys = [(1, 1), *((doc_id, 0) for doc_id in range(200, 400))]
    assert not any(store.get(*key) is not None for key in missing_keys)
    assert collect_rows(
        store.fetch(
            make_df(spark, "doc_id bigint, copy bigint", [*missing_keys, (1, 0)])
        ),
        "doc_id",
    ) == [(1,)]


def test_empty_store_has_no_documents_and_is_not_overwritten(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), WORD_TOKENIZER, 1)
    assert store.read(spark).isEmpty() and store.get(0) is None
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(tmp_path), WORD_TOKENIZER, 1)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_store(
            documents(spark, []), str(tmp_path), BYTE_TOKENIZER, 1, by_word=True
        )
