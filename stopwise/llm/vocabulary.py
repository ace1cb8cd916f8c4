"""Build corpus word counts and tokenise texts into subword ids."""

import base64
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from stopwise.llm.words import (
    WHITESPACE_LOWER_TABLE,
    WordBatch,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    ranges,
    segment_sums,
    iter_batch_slices,
    split_words,
)
from stopwise.operators.sizing import JOIN_PIECE_ROWS, salted_join
from stopwise.sources.workspace import materialize_as_parquet

DEFAULT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
COMMON_WORDS_BYTES = 24 << 20

# Matches a word and its leading space. BPE merging takes quadratic time, so very long words are encoded in chunks.
_PIECE_PATTERN = r" ?[^ ]{1,64}"
_COUNT_BATCH_SIZE = 4_000_000
_MAX_CACHED_IDS = 16 << 20
_WORD_BYTES = 16
_SLOT_MASK = (1 << 22) - 1
_ENCODED_SCHEMA = "ids BINARY, n_words BIGINT, n_common BIGINT, common_logs DOUBLE, other_keys ARRAY<BIGINT>"
# Skip dictionary encoding and compression: packed ids rarely repeat, compress poorly and are read several times.
_PLAIN_PARQUET_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's BPE ``ranks`` and the word counts of a training corpus, where end-of-text counts as a word.

    ``shared`` broadcasts the ranks and the most frequent words to the executors. ``rare_words`` holds all other words.
    """

    ranks: dict[bytes, int]
    shared: Broadcast
    rare_words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype for packing subword ids, with room for one extra id."""
        return np.min_scalar_type(max(self.ranks.values()) + 1).newbyteorder("<")


def read_ranks(tokenizer_file: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from ``tokenizer_file``, which defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    lines = (
        Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)
    }


class _SubwordTokenizer:
    """Tokenises words into subword ids. Each word is prefixed with a space so that the ids preserve word boundaries."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._starts_word = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._starts_word[
            [rank for piece, rank in ranks.items() if piece.startswith(b" ")]
        ] = True

    def spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids of all words as one flat array, along with the per-word bounds."""
        joined = pc.binary_join(
            to_list_array(words, [0, len(words)]), pa.scalar(b" ", words.type)
        )[0].as_py()
        line = " " + joined.decode(errors="replace") if joined else ""
        ids = self._encoding.encode_to_numpy(line, disallowed_special=()).astype(
            np.int32
        )
        return ids, np.append(np.flatnonzero(self._starts_word[ids]), len(ids))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of a partition's word hashes, flushing periodically to bound memory usage."""

    def count_keys(keys: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(keys), return_counts=True)), ["key", "count"]
        )

    buffered_keys = []
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            buffered_keys.append(
                split_words(batch["text"][row_slice], WHITESPACE_LOWER_TABLE)
                .hashes()
                .view(np.int64)
            )
            if sum(map(len, buffered_keys)) > _COUNT_BATCH_SIZE:
                yield count_keys(buffered_keys)
                buffered_keys = []
    if buffered_keys:
        yield count_keys(buffered_keys)


def build_vocabulary(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    common_bytes: int = COMMON_WORDS_BYTES,
) -> Vocabulary:
    """Count the words in every full text, keyed by 64-bit hash. The tokenizer is loaded from file, not trained.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts are treated as empty, and duplicate rows are
    each counted. Only the most frequent words, up to ``common_bytes``, are broadcast; this does not affect results.
    """
    ranks = read_ranks(tokenizer_file)
    num_texts = docs.count()
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "key BIGINT, count BIGINT"
    )
    word_counts = materialize_as_parquet(
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    freq_bin = floor(8 * log2("count"))
    # Bin 0 holds the words that occur once, which are never worth broadcasting.
    max_rare_bin, num_distinct, total_words = 0, 0, 0
    for bin_id, bin_size, occurrences in sorted(
        word_counts.groupBy(freq_bin).agg(count("*"), F.sum("count")).collect(),
        reverse=True,
    ):
        num_distinct = num_distinct + bin_size
        total_words = total_words + occurrences
        if num_distinct * _WORD_BYTES > common_bytes:
            max_rare_bin = max(max_rare_bin, bin_id)
    common = (
        word_counts.where(freq_bin > max_rare_bin)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"ranks": ranks, "common": common}
    )
    return Vocabulary(
        ranks,
        broadcast,
        word_counts.where(freq_bin <= max_rare_bin),
        num_texts,
        total_words + num_texts,
        num_distinct + (num_texts > 0),
    )


class _TextEncoder:
    """Encodes full texts, using a bounded cache of subword ids to avoid re-tokenising common words."""

    def __init__(self, ranks: dict[bytes, int], common: pa.Table, id_type: np.dtype):
        self._speller = _SubwordTokenizer(ranks)
        keys = common["key"].to_numpy()
        self._index = pd.Index(keys)
        self._slots = np.full(_SLOT_MASK + 1, -1, dtype=np.int32)
        self._slots[keys[::-1] & _SLOT_MASK] = np.arange(len(keys))[::-1]
        # Append a sentinel entry for words that are not found. Its subword ids are never cached.
        self._keys = np.append(keys, 0)
        self._logs = np.log10(np.append(common["count"].to_numpy(), 0) + 1)
        self._places = np.zeros((len(self._logs), 2), dtype=np.uint32)
        self._ids = np.zeros(0, dtype=id_type)
        self._used = 0

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each word's index in the common-word table, or -1 if it is missing.

        Each hash slot stores its most frequent word, so only collisions fall back to the slower pandas index.
        """
        entries = self._slots.take(keys & _SLOT_MASK).astype(np.intp)
        collisions = np.flatnonzero((self._keys.take(entries) != keys) & (entries >= 0))
        entries[collisions] = self._index.get_indexer(keys[collisions])
        return entries

    def _spell(
        self, words: WordBatch, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids of all words and the number of ids per word, tokenising only cache misses."""
        if self._used > _MAX_CACHED_IDS:
            self._places[:], self._used = 0, 0
        cache_spans = self._places.take(entries, axis=0)
        misses = np.flatnonzero(cache_spans[:, 1] == 0)
        ids, bounds = self._speller.spell(words.spellings(misses))
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used))
        self._ids[start : self._used] = ids
        cache_spans[misses] = self._places[entries[misses]] = np.column_stack(
            [start + bounds[:-1], np.diff(bounds)]
        )
        self._places[-1] = 0
        starts, sizes = cache_spans.T.astype(np.int64, order="C")
        return self._ids.take(ranges(starts, sizes)), sizes

    def encode(self, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts, WHITESPACE_LOWER_TABLE)
        keys = words.hashes().view(np.int64)
        entries = self._find(keys)
        ids, sizes = self._spell(words, entries)
        offsets = (
            sizes_to_bounds(segment_sums(sizes, words.bounds)) * ids.itemsize
        ).astype(np.int32)
        unmatched_indices = np.flatnonzero(entries < 0)
        unmatched_bounds = np.searchsorted(unmatched_indices, words.bounds)
        encoded = to_struct_array(
            ids=pa.Array.from_buffers(
                pa.binary(),
                len(texts),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
            n_words=words.counts(),
            n_common=words.counts() - np.diff(unmatched_bounds),
            common_logs=segment_sums(self._logs.take(entries), words.bounds),
            other_keys=to_list_array(keys[unmatched_indices], unmatched_bounds),
        )
        return pa.RecordBatch.from_struct_array(encoded)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each full text once, for both training and scoring, and materialise ``doc_id`` and packed ``ids``.

    The result has one row per input row, including rows with null or duplicate ids. It also contains the columns
    required by :func:`with_unigram_scores`.
    """
    broadcast = vocabulary.shared
    id_type = vocabulary.id_type

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
            if "encoder" not in (worker_state := broadcast.value):
                worker_state["encoder"] = _TextEncoder(
                    worker_state["ranks"], worker_state["common"], id_type
                )
            for row_slice in iter_batch_slices(batch["text"]):
                yield worker_state["encoder"].encode(
                    batch["text"][row_slice]
                ).add_column(0, "doc_id", batch["doc_id"][row_slice])

    encoded_df = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_partition, f"doc_id BIGINT, {_ENCODED_SCHEMA}"
    )
    return materialize_as_parquet(
        encoded_df.withColumn("row", monotonically_increasing_id()),
        **_PLAIN_PARQUET_OPTIONS,
    )


def with_unigram_scores(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``base_score``, the add-one smoothed unigram log10 probability of a text's words and end-of-text token.

    Also adds ``n_tokens`` (tokens in the text), ``n_known`` (those seen in training) and ``train_tokens`` (tokens in
    the training corpus). Common words are scored during encoding, so only the remaining word hashes are shuffled to
    join with their counts.
    """
    other_keys_df = encoded_df.select("row", explode("other_keys").alias("key"))
    rare_stats = salted_join(
        other_keys_df, vocabulary.rare_words, ["key"], col("row"), JOIN_PIECE_ROWS
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_logs")
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("common_logs") + col("rare_logs") + math.log10(vocabulary.texts + 1)
    )
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": col("n_common") + col("n_rare") + int(vocabulary.texts > 0),
        "train_tokens": lit(vocabulary.tokens).cast("bigint"),
        "base_score": log_count_sum
        - n_tokens * math.log10(vocabulary.tokens + vocabulary.distinct_tokens + 1),
    }
    return (
        encoded_df.join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_logs"])
        .withColumns(score_columns)
    )
