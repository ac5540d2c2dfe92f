"""Packing tokenized documents into training sequences by best-fit decreasing."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    shard_count,
    slice_texts,
)

WINDOW = 4096
# Token ids are stored as little-endian unsigned 32-bit integers in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Rows with the same doc_id get a new salt after this many repeats, to spread them across shards.
_REPEATS_PER_SALT = 16
_WORD_CACHE_SIZE = 2**21
_WORDS_PER_CALL = 4096
_WHITESPACE_PROBE = "One  two,\nthree's\t4 5é "


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize, split and pack all documents; see ``tokenize_into_pieces`` and ``place_pieces``."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, eos_id, window)
    return place_pieces(pieces, shard_count(docs), window)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into full windows and a remainder.

    A piece has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``ids``,
    and a ``salt`` that is 0 unless its ``doc_id`` is a hot key. Null or blank text yields only
    ``eos_id``. Every row is treated as a document, even with a null or duplicate id. The tokenizer
    file only needs to exist on the driver.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = _CachingEncoder(
                    broadcast.value["definition"]
                )
            ranks, min_ranks = (
                pc.rank(batch["doc_id"], tiebreaker=method)
                for method in ("first", "min")
            )
            salts = (
                pc.subtract(ranks, min_ranks).to_numpy().astype(np.int64)
                // _REPEATS_PER_SALT
            )
            row_offset = 0
            for texts in slice_texts(batch["text"], 2**22):
                ids, token_counts = broadcast.value["encoder"].encode(texts)
                ids = np.insert(ids, np.cumsum(token_counts), eos_id)
                token_counts = token_counts + 1
                piece_counts = -(-token_counts // window)
                rows = segment_ids(piece_counts)
                starts = concat_ranges(0, piece_counts) * window
                lengths = np.minimum(token_counts[rows] - starts, window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + rows),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[rows],
                        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                        "salt": salts[row_offset + rows],
                    }
                )
                row_offset += len(texts)

    rows = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "make_valid_utf8(text) AS text"
    )
    schema = (
        "doc_id long, start long, length long, doc_tokens long, ids binary, salt long"
    )
    return rows.mapInArrow(tokenize_batches, schema)


def place_pieces(pieces: DataFrame, n_shards: int, window: int = WINDOW) -> DataFrame:
    """Pack pieces by ``length``, adding ``sequence_id`` and ``offset`` and dropping any ``salt``.

    Pieces are hash-partitioned on all columns, so shards have the same length distribution, and
    each shard is packed independently. The hash also breaks ties between pieces of equal length,
    making the result deterministic. Sequence ids are unique but may have gaps.
    """
    salted = pieces
    pieces = pieces.drop("sequence_id", "offset", "salt")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_pieces = pa.Table.from_struct_array(shard["piece"])
        order = np.lexsort(
            (shard["draw"].to_numpy(), -shard_pieces["length"].to_numpy())
        )
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = pack_best_fit(
            shard_pieces["length"].take(order).to_pylist(), window
        )
        with_sequence_ids = shard_pieces.append_column(
            "sequence_id", [sequence_ids * n_shards + shard["shard"][0].as_py()]
        )
        return with_sequence_ids.append_column("offset", [offsets])

    hashed = salted.select(
        F.struct(*pieces.columns).alias("piece"), F.xxhash64("*").alias("draw")
    )
    sharded = hashed.withColumn("shard", F.pmod("draw", n_shards)).groupBy("shard")
    return sharded.applyInArrow(pack_shard, schema)


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``doc_ids``, ``length`` and ``ids``.

    The token ids are padded to ``window`` unless the length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("length")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count("length") == 1, F.col("length"))
        .otherwise(window)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        "length",
        padded_ids.alias("ids"),
    )


def pack_best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Apply best-fit bin packing and return each piece's sequence id and offset."""
    open_sequences = _CapacitySegmentTree(window)
    n_sequences = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        sequence_id, capacity = open_sequences.take_tightest(length) or (
            n_sequences,
            window,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids.append(sequence_id)
        offsets.append(window - capacity)
        if capacity > length:
            open_sequences.add(sequence_id, capacity - length)
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """A segment tree over remaining capacities. A node counts the open sequences in its range."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, sequence_id: int, capacity: int) -> None:
        self._by_room.setdefault(capacity, []).append(sequence_id)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` as (id, capacity), or None if none fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return self._by_room[capacity].pop(), capacity

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._counts[node] += delta
            node >>= 1


class _CachingEncoder:
    """A batch encoder that caches token ids per word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_WHITESPACE_PROBE) == [
            *chain(*map(self._ids, _WHITESPACE_PROBE.split()))
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        if not self._by_word:
            encoded = [
                np.array(self._ids(text), TOKEN_ID_DTYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = TokenizedTexts(texts)
        data, offsets = flatten_bytes(self._look_up(words.vocabulary).take(words.ids))
        return (
            data.view(TOKEN_ID_DTYPE),
            segment_sums(np.diff(offsets), words.counts) // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        cache_misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = [
            self._encode_words(
                cache_misses[start : start + _WORDS_PER_CALL].to_pylist()
            )
            for start in range(0, len(cache_misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(token_counts)
        )
