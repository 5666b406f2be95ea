"""Storage for a corpus as raw token ids, with constant-time lookup by document.

A store is a directory containing:

- ``shards/N.ids``: raw little-endian token ids in ``doc_id`` order, 16-bit if they fit and 32-bit otherwise;
- ``index/N.hash``: the minimal perfect hash for one partition of the keys;
- ``index/N.slots``: the key fingerprint, shard, offset and length for each slot of that hash;
- ``keys``: a Parquet table used to list the keys;
- ``manifest.json``: the id dtype and the sizes. It is written last and marks the store as complete.

A key consists of a ``doc_id`` and a ``copy`` number, which is 0 unless the id is duplicated.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import arrays
from streamlens.llm.corpus import map_sorted_partitions, text_or_empty
from streamlens.llm.encoder import Encoder, worker_encoder
from streamlens.llm.perfect_hash import MAX_LEVELS, PerfectHash, hash_keys
from streamlens.llm.workspace import ship_library, workspace
from streamlens.session import shuffle_partitions
from streamlens.storage import SharedPath

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
FINGERPRINT_SEED = MAX_LEVELS
PART_SEED = MAX_LEVELS + 1
KEYS_PER_PARTITION = 1 << 16
# Chunk sizes: bytes of text per encode call, and token ids per read.
ENCODED_BYTES, READ_TOKENS = 1 << 22, 1 << 20
# A tokenizer that supports word-by-word encoding returns the same ids for this text in both modes.
WHITESPACE_PROBE = " Two  words,\tthen\r\n3 more. "

KEY_SCHEMA = "doc_id bigint, copy bigint"
LOCATION_SCHEMA = f"{KEY_SCHEMA}, shard int, offset bigint, n_tokens bigint"


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. ``shard_tokens`` holds the token count of each shard."""

    location: str
    id_type: str
    parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, location: str) -> TokenStore:
        return cls(location, **json.loads(_read_bytes(f"{location}/manifest.json")))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return one document's token ids, or None if the key is not found.

        A lookup takes three small reads regardless of the store's size and does not use Spark.
        """
        key = _key_matrix(pa.array([doc_id], pa.int64()), pa.array([copy]))
        index_prefix = f"{self.location}/index/{_partition_ids(key, self.parts)[0]}"
        slot = int(
            PerfectHash.from_bytes(_read_bytes(f"{index_prefix}.hash")).slots(key)[0]
        )
        if slot < 0:
            return None
        with _open_input_file(f"{index_prefix}.slots") as slots_file:
            fingerprint, shard, offset, n_tokens = _read_items(
                slots_file, SLOT_DTYPE, slot, 1
            )[0].item()
        if fingerprint != hash_keys(key, FINGERPRINT_SEED)[0]:
            return None
        with _open_input_file(f"{self.location}/shards/{shard}.ids") as shard_file:
            return _read_items(shard_file, np.dtype(self.id_type), offset, n_tokens)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with the same output schema as ``fetch``."""
        return self.fetch(
            spark.read.schema(KEY_SCHEMA).parquet(f"{self.location}/keys")
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up (``doc_id``, ``copy``) keys in the index, dropping any that are not found.

        Adds ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (the token ids as
        little-endian unsigned 32-bit integers).
        """
        ship_library(keys.sparkSession)
        keys = keys.select(F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint"))
        doc_locations = map_sorted_partitions(
            _with_partition_id(keys, self.parts), self._locate, LOCATION_SCHEMA, "part"
        )
        schema = f"{KEY_SCHEMA}, start bigint, n_tokens bigint, ids binary"
        return map_sorted_partitions(
            doc_locations, self._load, schema, "shard", "offset"
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, rows in _iter_key_groups(batches, "part"):
            keys = _key_matrix(rows["doc_id"], rows["copy"])
            index_prefix = f"{self.location}/index/{partition_id}"
            slots = PerfectHash.from_bytes(_read_bytes(f"{index_prefix}.hash")).slots(
                keys
            )
            has_slot = slots >= 0
            records = np.frombuffer(_read_bytes(f"{index_prefix}.slots"), SLOT_DTYPE)[
                slots[has_slot]
            ]
            columns = {name: rows[name].filter(has_slot) for name in ("doc_id", "copy")}
            columns |= {name: records[name].copy() for name in SLOT_DTYPE.names[1:]}
            yield pa.record_batch(columns).filter(
                records["fingerprint"] == hash_keys(keys[has_slot], FINGERPRINT_SEED)
            )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_starts = arrays.lengths_to_offsets(self.shard_tokens)
        id_type = np.dtype(self.id_type)
        for shard, rows in _iter_key_groups(batches, "shard"):
            offsets, lengths = arrays.columns_to_numpy(rows, "offset", "n_tokens")
            with _open_input_file(f"{self.location}/shards/{shard}.ids") as file:
                # Coalesce nearby documents into a single read.
                for start, end in pairwise(arrays.run_offsets(offsets // READ_TOKENS)):
                    chunk, starts, sizes = (
                        rows[start:end],
                        offsets[start:end],
                        lengths[start:end],
                    )
                    ids = _read_items(
                        file, id_type, starts[0], starts[-1] + sizes[-1] - starts[0]
                    ).astype("<u4")
                    id_bytes = [
                        ids[offset : offset + size].tobytes()
                        for offset, size in zip(starts - starts[0], sizes)
                    ]
                    columns = [
                        chunk["doc_id"],
                        chunk["copy"],
                        starts + shard_starts[shard],
                        sizes,
                        id_bytes,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "copy", "start", "n_tokens", "ids"]
                    )


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    by_word: bool = False,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write a store to ``location``, which must be unused.

    One task encodes each ``doc_id`` range and streams it to its shard, and one task builds each index partition,
    so memory use does not grow with the corpus. File writes are atomic, and a retried task writes identical
    bytes. ``shards`` defaults to the number of shuffle partitions. ``by_word`` is several times faster, but
    requires a tokenizer that splits on whitespace and discards it.

    Null or empty text is stored as just ``end_id``. Rows with the same ``doc_id`` are all stored, ordered by
    text and distinguished by ``copy``. Null ids sort last. Empty input produces an empty store.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    if not SharedPath(spark, location).is_unused():
        raise FileExistsError(location)
    definition = _read_bytes(tokenizer_path).decode()
    encoder = Encoder(definition)
    probe = pa.array([WHITESPACE_PROBE])
    if by_word and not np.array_equal(
        encoder.encode(probe)[0], encoder.encode_by_word(probe)[0]
    ):
        raise ValueError(
            "this tokenizer keeps white space, so it cannot encode word by word"
        )
    id_type = "<u2" if max(encoder.greatest_id(), end_id) < 2**16 else "<u4"

    with workspace(spark) as ws:
        sort_key = F.asc_nulls_last("doc_id")
        rows = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        rows = rows.repartitionByRange(shards or shuffle_partitions(spark), sort_key)
        write_fn = partial(
            _write_shard,
            location,
            spark.sparkContext.broadcast(definition),
            by_word,
            end_id,
            id_type,
        )
        doc_locations = ws.store(
            rows.sortWithinPartitions(sort_key, "text").mapInArrow(
                write_fn, LOCATION_SCHEMA
            )
        )
        shard_stats = (
            doc_locations.groupBy("shard")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        tokens_by_shard = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
        n_partitions = max(
            len(shard_stats),
            sum(n_docs for _, _, n_docs in shard_stats) // KEYS_PER_PARTITION + 1,
        )

        # Add a null-key placeholder row per partition so that empty partitions still get index files.
        placeholders = spark.range(n_partitions).toDF("part")
        index_rows = _with_partition_id(doc_locations, n_partitions).unionByName(
            placeholders, allowMissingColumns=True
        )
        ws.store(
            map_sorted_partitions(
                index_rows, partial(_write_index, location), KEY_SCHEMA, "part"
            ),
            f"{location}/keys",
        )

    shard_tokens = [
        tokens_by_shard.get(shard, 0)
        for shard in range(max(tokens_by_shard, default=-1) + 1)
    ]
    manifest = {"id_type": id_type, "parts": n_partitions, "shard_tokens": shard_tokens}
    SharedPath(spark, f"{location}/manifest.json").write_once(json.dumps(manifest))
    return TokenStore.open(location)


def _write_shard(
    location: str,
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    encoder = worker_encoder(definition.value)
    tokens_written, prev_doc_id, copy = 0, None, -1
    with _atomic_write(f"{location}/shards/{shard}.ids") as file:
        for chunk in arrays.iter_chunks(batches, ENCODED_BYTES):
            ids, offsets = (encoder.encode_by_word if by_word else encoder.encode)(
                chunk["text"]
            )
            file.write(np.insert(ids.astype(id_type), offsets[1:], end_id))
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written, copies = offsets[-1], []
            for doc_id in chunk["doc_id"].to_pylist():
                prev_doc_id, copy = doc_id, copy + 1 if doc_id == prev_doc_id else 0
                copies.append(copy)
            columns = [
                chunk["doc_id"],
                copies,
                np.full(len(chunk), shard, np.int32),
                offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "copy", *SLOT_DTYPE.names[1:]])


def _write_index(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, rows in _iter_key_groups(
        arrays.rebatch_by_key(batches, "part"), "part"
    ):
        rows = rows.filter(rows["copy"].is_valid())
        keys = _key_matrix(rows["doc_id"], rows["copy"])
        perfect_hash = PerfectHash.build(keys)
        records = np.empty(len(keys), SLOT_DTYPE)
        fields = [
            hash_keys(keys, FINGERPRINT_SEED),
            *arrays.columns_to_numpy(rows, *SLOT_DTYPE.names[1:]),
        ]
        records[perfect_hash.slots(keys)] = np.rec.fromarrays(fields, SLOT_DTYPE)
        for suffix, content in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", records.tobytes()),
        ):
            with _atomic_write(f"{location}/index/{partition_id}.{suffix}") as file:
                file.write(content)
        yield rows.select(["doc_id", "copy"])


def _key_matrix(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), 2 * copies.to_numpy() + is_null]
    ).view(np.uint64)


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (hash_keys(keys, PART_SEED) % n_partitions).astype(np.int64)


def _with_partition_id(keys: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(_partition_ids(_key_matrix(doc_ids, copies), n_partitions))

    return keys.withColumn(
        "part", F.arrow_udf(assign_partitions, "bigint")("doc_id", "copy")
    )


def _iter_key_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[key].to_numpy()
        yield from (
            (values[start], batch[start:end])
            for start, end in pairwise(arrays.run_offsets(values))
        )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location, safe=":/@") if ":/" in location else os.path.abspath(location)
    )


def _open_input_file(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def _read_bytes(location: str) -> bytes:
    with _open_input_file(location) as file:
        return file.read()


def _read_items(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(start) * dtype.itemsize), dtype
    )


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Yield a temporary file and rename it to ``location`` once the write succeeds."""
    fs, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, path)
