"""Semi-supervised document quality classification, co-trained on text and metadata from a small set of labels."""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_set,
    floor,
    lit,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from stopwise.functions.names import quote_identifier
from stopwise.llm.corpus import columns_by_name, with_derived_columns
from stopwise.llm.cotraining import CoTrainedModel, co_train
from stopwise.llm.sparse_logistic import NUM_HASH_BUCKETS, Features, SparseLinear
from stopwise.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    GOLDEN_RATIO,
    WordBatch,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    distinct_in_segments,
    bounds_to_segment_ids,
    hash_word_ngrams,
    segment_sums,
    iter_batch_slices,
    split_words,
    to_utf8_bytes,
    window_starts,
)
from stopwise.sources.workspace import checkpoint_rows, materialize_as_parquet

TARGETS = ("quality", "toxic")
METADATA = ("source", "lang", "n_chars")
MAX_LABELLED = 10_000
PSEUDO_LABELS = 1_500
# Number of training texts collected to the driver and held in memory at a time.
FETCH_ROWS = 500

_GRAM_BYTES = (4, 6)
_BUCKET_SHIFT = np.uint64(64 - (NUM_HASH_BUCKETS - 1).bit_length())
# Smoothing terms added to ratio denominators, so that very short texts do not get extreme values.
_PRIOR_BYTES, _PRIOR_WORDS = 40, 8
# Word and n-gram counts are normalized per this many bytes, which is also added to the text length for smoothing.
_RATE_BYTES = 400
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "|/\\<>[]{}",
    "#*$%&@^~=+_",
)
_SHAPE_FEATURES = len(_CHARACTER_KINDS) + 5
_SCORES = ("text_score", "metadata_score", "quality_score", "toxic_score")
_DESCRIPTION = pa.schema(
    {"values": pa.list_(pa.int32()), **dict.fromkeys(TARGETS, pa.int32())}
)


@dataclass(frozen=True)
class QualityModel:
    """One co-trained classifier per target, using text statistics, words, n-grams and the ``metadata`` columns."""

    metadata: Sequence[str]
    classifiers: dict[str, CoTrainedModel]


def _char_ngram_hashes(words: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ``length``-byte n-gram of every space-padded word, returning the hashes and per-text bounds."""
    byte_windows = np.ndarray((len(words.data) - 7,), "<u8", words.data, strides=(1,))
    in_word = words.data != ord(" ")
    starts = np.flatnonzero(
        np.logical_and.reduce(
            [in_word[offset:][: len(byte_windows)] for offset in range(1, length - 1)]
        )
    )
    hashes = byte_windows[starts]
    hashes &= np.uint64((1 << 8 * length) - 1)
    hashes *= GOLDEN_RATIO
    return hashes, np.searchsorted(starts, words.byte_bounds - 1)


def _bucket_counts(
    words: WordBatch, hashes: np.ndarray, bucket_mask: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Count each text's words and n-grams by hash bucket, returning buckets, counts and per-text bounds (CSR)."""
    text_bucket_keys = []
    for values, bounds in [
        (hashes, words.bounds),
        *(_char_ngram_hashes(words, length) for length in _GRAM_BYTES),
    ]:
        keys = (values >> _BUCKET_SHIFT).view(np.int64)
        if bucket_mask is not None:
            selected = np.flatnonzero(bucket_mask.take(keys))
            keys = keys[selected]
            bounds = np.searchsorted(selected, bounds)
        text_bucket_keys.append(bounds_to_segment_ids(bounds) * NUM_HASH_BUCKETS + keys)
    sorted_keys = np.sort(np.concatenate(text_bucket_keys))
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    distinct_keys = sorted_keys[run_starts]
    counts = np.diff(run_starts, append=len(sorted_keys))
    bounds = np.searchsorted(
        distinct_keys, np.arange(len(words.bounds)) * NUM_HASH_BUCKETS
    )
    return (distinct_keys % NUM_HASH_BUCKETS).astype(np.int32), counts, bounds


def _nonzero_bucket_mask(*models: SparseLinear) -> np.ndarray:
    """Return a mask of the buckets with a weight in any model. The rest do not affect scores and can be skipped."""
    bucket_mask = np.zeros(NUM_HASH_BUCKETS, dtype=bool)
    bucket_mask[np.concatenate([model.keys for model in models])] = True
    return bucket_mask


def _featurise_texts(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[Features, np.ndarray]:
    """Return the text features, optionally restricted to ``bucket_mask``, and the word count of each text."""
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in to_utf8_bytes(texts)
        ]
    )
    char_class_counts = np.column_stack(
        [
            byte_counts[:, list(char_class.encode())].sum(axis=1)
            for char_class in _CHARACTER_KINDS
        ]
    )
    words = split_words(texts, ALPHANUMERIC_LOWER_TABLE)
    hashes = words.hashes()
    word_counts = words.counts()
    distinct_bounds = distinct_in_segments(hashes, words.bounds)[1]
    starts, bounds = window_starts(words.bounds, 3)
    repeat_counts = [
        word_counts - np.diff(distinct_bounds),
        np.diff(bounds)
        - np.diff(distinct_in_segments(hash_word_ngrams(hashes, starts, 3), bounds)[1]),
        segment_sums(hashes[starts] == hashes[starts + 1], bounds),
    ]
    dense_features = [
        np.sqrt(
            char_class_counts / (byte_counts.sum(axis=1, keepdims=True) + _PRIOR_BYTES)
        ),
        np.column_stack(repeat_counts) / (word_counts[:, None] + _PRIOR_WORDS),
        np.log(
            (segment_sums(words.lengths, words.bounds) + _PRIOR_BYTES)
            / (word_counts + _PRIOR_WORDS)
        ),
        1 / np.sqrt(word_counts + _PRIOR_WORDS),
    ]
    keys, term_counts, key_bounds = _bucket_counts(words, hashes, bucket_mask)
    term_frequencies = term_counts * np.repeat(
        _RATE_BYTES / (np.diff(words.byte_bounds) + _RATE_BYTES), np.diff(key_bounds)
    )
    return (
        Features.keyed(
            np.column_stack(dense_features),
            keys,
            term_frequencies.astype(np.float16),
            key_bounds,
        ),
        word_counts,
    )


def _build_text_features(texts: pa.ChunkedArray) -> Features:
    """Build dense statistics and all word and n-gram features for any number of texts, including zero."""
    feature_batches = [
        _featurise_texts(chunk[batch_slice])[0]
        for chunk in texts.chunks
        for batch_slice in iter_batch_slices(chunk)
    ]
    return Features.stacked(
        feature_batches or [Features.of(np.zeros((0, _SHAPE_FEATURES)))]
    )


def _text_logit(model: SparseLinear) -> Column:
    @arrow_udf("double")
    def text_logit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bucket_mask = _nonzero_bucket_mask(model)
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield pa.array(
                    model.logits(_featurise_texts(texts[batch_slice], bucket_mask)[0])
                )

    return text_logit("text")


def _build_metadata_features(values: pa.ListArray) -> Features:
    """Encode each row's hashed metadata ``values`` as sparse indicator features."""
    keys = values.flatten().to_numpy()
    bounds = sizes_to_bounds(values.value_lengths().to_numpy())
    return Features.keyed(np.zeros((len(values), 0)), keys, np.ones(len(keys)), bounds)


def _metadata_logit(model: SparseLinear) -> Column:
    @arrow_udf("double")
    def metadata_logit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array(model.logits(_build_metadata_features(values)))

    return metadata_logit("values")


def _hash_metadata_columns(docs: DataFrame, names: Sequence[str]) -> Column:
    """Hash each metadata column to a bucket. Numbers are binned on a log2 scale, and null is its own category."""

    def hash_column(name: str) -> Column:
        column = col(quote_identifier(name))
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return xxhash64(
            lit(name),
            (floor(log2(column + 1.0)) if is_numeric else column).cast("string"),
        )

    return array(*(pmod(hash_column(name), NUM_HASH_BUCKETS) for name in names)).cast(
        "array<int>"
    )


def _sample_labels(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Return majority-vote labels for up to ``max_labelled`` documents, sampled by hash, with a broadcast hint."""
    votes = [
        avg(col(name).cast("int")) if name in labels.columns else lit(None)
        for name in TARGETS
    ]
    majority_labels = (
        when(vote > 0.5, 1).when(vote < 0.5, 0).alias(name)
        for vote, name in zip(votes, TARGETS)
    )
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(*majority_labels)
        .dropna("all", subset=list(TARGETS))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return broadcast(
        checkpoint_rows(valid_labels.orderBy(xxhash64("doc_id")).limit(max_labelled))
    )


@dataclass(frozen=True)
class _Corpus:
    """All ``documents`` with sampling hash (``lot``), labels and metadata, plus a materialized text-free ``index``."""

    documents: DataFrame
    index: DataFrame

    def _fetch(
        self, sample: DataFrame, max_rows: int
    ) -> tuple[tuple[Features, Features], pa.Table]:
        """Collect the text features, metadata features and labels for a ``sample`` of up to ``max_rows`` index rows.

        Texts are smaller than their features, so they are streamed to the driver in batches and featurised there.
        The text features are spilled to a temporary file.
        """
        sample_keys = sample.agg(
            sort_array(collect_set(struct("lot", "values"))).alias("lots")
        )
        sample_keys = sample_keys.select(posexplode("lots")).selectExpr(
            "col.*", f"int(pos DIV {FETCH_ROWS}) AS batch"
        )
        sampled_docs = self.documents.join(broadcast(sample_keys), ["lot", "values"])
        sampled_docs = (
            sampled_docs.repartitionById(max_rows // FETCH_ROWS + 1, "batch")
            .distinct()
            .sortWithinPartitions("lot", "values")
        )
        row_iterator = sampled_docs.withColumn(
            "text", col("text").cast("binary")
        ).toLocalIterator(prefetchPartitions=True)
        text_features = [_build_text_features(pa.chunked_array([], pa.large_binary()))]
        records = []
        while batch := list(islice(row_iterator, FETCH_ROWS)):
            text_features.append(
                _build_text_features(
                    pa.chunked_array([[row.text for row in batch]], pa.large_binary())
                ).on_disk()
            )
            records += [
                {name: row[name] for name in _DESCRIPTION.names} for row in batch
            ]
        records = pa.Table.from_pylist(records, _DESCRIPTION)
        views = Features.stacked(text_features), _build_metadata_features(
            records["values"].combine_chunks()
        )
        return views, records.select(TARGETS)

    def labelled(self, max_rows: int) -> tuple[tuple[Features, Features], pa.Table]:
        """Return both feature views and the labels for up to ``max_rows`` rows that have at least one label."""
        labelled_keys = self.index.dropna("all", subset=list(TARGETS)).select(
            "lot", "values"
        )
        return self._fetch(
            labelled_keys.distinct().orderBy("lot").limit(max_rows), max_rows
        )

    def confident(
        self,
        among: Column,
        confidence: float,
        max_rows: int,
        models: list[SparseLinear],
    ) -> tuple[Features, Features]:
        """Score the rows matching ``among`` and return features for up to ``max_rows`` confident rows per model."""
        min_logit = math.log(confidence / (1 - confidence))
        scored = (self.documents, _text_logit(models[0])), (
            self.index,
            _metadata_logit(models[1]),
        )
        confident_dfs = (
            df.where(among).where(F.abs(logit) >= min_logit) for df, logit in scored
        )
        text_sample, metadata_sample = (
            df.select("lot", "values").orderBy("lot").limit(max_rows)
            for df in confident_dfs
        )
        return self._fetch(text_sample.union(metadata_sample), 2 * max_rows)[0]


def _read_corpus(
    docs: DataFrame, sampled_labels: DataFrame, metadata: Sequence[str]
) -> _Corpus:
    enriched = docs.select(
        "doc_id", "text", _hash_metadata_columns(docs, metadata).alias("values")
    )
    enriched = enriched.where(col("text").rlike(r"\S")).join(
        sampled_labels, "doc_id", "left"
    )
    documents = enriched.select(
        xxhash64("doc_id", "text").alias("lot"), *TARGETS, "values", "text"
    )
    return _Corpus(documents, materialize_as_parquet(documents.drop("text")))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = METADATA,
    max_labelled: int = MAX_LABELLED,
    exchanges: int = 3,
    pseudo_labels: int = PSEUDO_LABELS,
    confidence: float = 0.98,
) -> QualityModel:
    """Co-train text and metadata classifiers on the ``quality`` and optional ``toxic`` columns of ``labels``.

    The text view uses whole-text statistics (character classes, repetition, word length) and hashed, regularised word
    and character n-gram features, so that related words share weights. The metadata view uses the hashed values of the
    ``metadata`` columns. Both are first trained on at most ``max_labelled`` labelled documents, sampled by hash. The
    remaining documents are hash-partitioned across ``exchanges`` co-training rounds. In each round, both views score
    that round's documents on the cluster, pass each other up to ``pseudo_labels`` high-confidence examples, and are
    refitted on all features of those examples. Only training rows are collected, and their features are stored on disk.

    Null labels, labels for unknown documents and blank texts are skipped. Duplicate labels are resolved by majority
    vote, and ties count as unlabelled. With no labels, every probability is 0.5.
    """
    corpus = _read_corpus(docs, _sample_labels(docs, labels, max_labelled), metadata)
    classifiers = {}
    views, labels = corpus.labelled(max_labelled)
    for target in TARGETS:
        round_filters = (
            col(target).isNull() & (pmod("lot", exchanges) == round_index)
            for round_index in range(exchanges)
        )
        samplers = [
            partial(corpus.confident, round_filter, confidence, pseudo_labels)
            for round_filter in round_filters
        ]
        labelled_views = [
            view.where(labels[target].is_valid().to_numpy()) for view in views
        ]
        classifiers[target] = co_train(
            labelled_views, labels[target].drop_null().to_numpy(), samplers, confidence
        )
    return QualityModel(tuple(metadata), classifiers)


def _score_batch(
    texts: pa.Array, values: pa.Array, model: QualityModel, bucket_mask: np.ndarray
) -> pa.StructArray:
    text_features, word_counts = _featurise_texts(texts, bucket_mask)
    views = text_features, _build_metadata_features(values)
    quality, toxic = (
        model.classifiers[target].probabilities(views) for target in TARGETS
    )
    scores = np.column_stack([quality, toxic[:, -1]]) * (word_counts > 0)[:, None]
    return to_struct_array(**dict(zip(_SCORES, np.ascontiguousarray(scores.T))))


def _quality_scores_column(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf(f"struct<{', '.join(f'{name}: double' for name in _SCORES)}>")
    def quality_scores(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        bucket_mask = _nonzero_bucket_mask(
            *(classifier.views[0] for classifier in model.classifiers.values())
        )
        for texts, values in batches:
            for batch_slice in iter_batch_slices(texts):
                yield _score_batch(
                    texts[batch_slice], values[batch_slice], model, bucket_mask
                )

    return quality_scores("text", _hash_metadata_columns(docs, model.metadata))


def _passes_thresholds(scores: Column, min_quality: float, max_toxic: float) -> Column:
    return (scores.quality_score >= min_quality) & (scores.toxic_score <= max_toxic)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Add ``quality_score`` and ``toxic_score`` probabilities, and a ``kept`` flag for passing both thresholds.

    ``text_score`` and ``metadata_score`` are the quality probabilities from each view alone. All scores are 0 for null
    texts and texts without words. Null and unseen metadata values are allowed. Scoring is row-wise, with no shuffle.
    """

    def build_output_columns(scores: Column) -> dict[str, Column]:
        return {name: scores[name] for name in _SCORES} | {
            "kept": _passes_thresholds(scores, min_quality, max_toxic)
        }

    return with_derived_columns(
        docs, _quality_scores_column(docs, model), build_output_columns
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    max_toxic: float = 0.5,
) -> DataFrame:
    """Return the documents that :func:`score_quality` marks as kept, unchanged."""
    return docs.where(
        _passes_thresholds(_quality_scores_column(docs, model), min_quality, max_toxic)
    ).select(columns_by_name(docs))
