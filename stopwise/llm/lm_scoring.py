"""Train a causal self-attention language model on a full corpus and score documents with it.

The model is a distribution over sequences of subword ids. Every subword in the training data has its own embedding
and output weights, so the network predicts the next subword directly. Subwords not seen in training map to a single
unknown token and share its probability equally.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from stopwise.llm.attention import (
    Adam,
    Network,
    NetworkConfig,
    Windows,
    build_windows,
    init_parameters,
)
from stopwise.llm.vocabulary import Vocabulary, with_unigram_scores
from stopwise.llm.words import iter_batch_slices

PHASE_SHARES = (1, 7, 56)

_UNSEEN_SUBWORD_COUNT = 0.01
# Model replicas are averaged in blocks of this many parameters.
_PARAMETER_BLOCK_SIZE = 512


class SubwordMapping(NamedTuple):
    """Maps each subword id to its network token and its log probability given that token. The last id is end-of-text."""

    tokens: np.ndarray
    log_shares: np.ndarray
    id_type: np.dtype

    def batches(
        self, sequences: list[np.ndarray], shape: NetworkConfig
    ) -> Iterator[Windows]:
        """Map subword id sequences to network tokens and return batches of context windows."""
        return build_windows(
            [self.tokens.take(ids) for ids in sequences], self.tokens[-1], shape
        ).batches()


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary."""

    shape: NetworkConfig
    parameters: np.ndarray
    subwords: SubwordMapping
    vocabulary: Vocabulary


def _unpack_subword_ids(
    packed_ids: pa.Array, id_type: np.dtype
) -> Iterator[list[np.ndarray]]:
    """Unpack encoded texts into arrays of subword ids, in batches of bounded size."""
    return (
        [np.frombuffer(ids, id_type) for ids in packed_ids[batch_slice].to_pylist()]
        for batch_slice in iter_batch_slices(packed_ids)
    )


def _count_subwords(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, dtype=np.int64)
    for batch in batches:
        counts[-1] += len(batch)
        for sequences in _unpack_subword_ids(batch["ids"], id_type):
            counts += np.bincount(np.concatenate(sequences), minlength=size)
    yield pa.RecordBatch.from_pydict(
        {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _build_frequency_classes(
    encoded_df: DataFrame, vocabulary: Vocabulary, shape: NetworkConfig
) -> tuple[SubwordMapping, NetworkConfig, np.ndarray]:
    """Rank subwords by descending frequency and bin them into softmax classes.

    Returns the subword mapping, the updated network config and each token's relative frequency. Classes are balanced
    by the sum of the square roots of their counts, which minimises the average softmax size.
    """
    size = max(vocabulary.ranks.values()) + 2
    count_partition = partial(_count_subwords, id_type=vocabulary.id_type, size=size)
    counts_table = (
        encoded_df.select("ids")
        .mapInArrow(count_partition, "id BIGINT, count BIGINT")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.bincount(counts_table[0].to_numpy(), counts_table[1].to_numpy(), size)

    counts[-1] = max(counts[-1], 1)
    ranked_ids = np.argsort(-counts, kind="stable")
    n_seen = int(np.count_nonzero(counts))
    tokens = np.minimum(np.argsort(ranked_ids), n_seen).astype(
        np.min_scalar_type(n_seen)
    )
    token_counts = np.bincount(tokens, counts + _UNSEEN_SUBWORD_COUNT)
    sqrt_counts = np.sqrt(token_counts)
    class_ids = (
        (np.cumsum(sqrt_counts) - sqrt_counts / 2) / sqrt_counts.sum() * shape.classes
    ).astype(int)
    class_sizes = tuple(np.unique(class_ids, return_counts=True)[1].tolist())
    shape = shape._replace(
        embeddings=len(token_counts), classes=len(class_sizes), class_sizes=class_sizes
    )
    return (
        SubwordMapping(
            tokens, -np.log(np.bincount(tokens))[tokens], vocabulary.id_type
        ),
        shape,
        token_counts / token_counts.sum(),
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    subwords: SubwordMapping,
    shape: NetworkConfig,
    parameters: np.ndarray,
    steps_before: float,
) -> Iterator[pa.RecordBatch]:
    """Train a model replica on one partition.

    Yields the parameters followed by the step count, split into blocks, with the token count as the averaging weight.
    """
    network = Network(shape, parameters)
    optimiser = Adam(network, steps_before)
    n_tokens = 0
    for batch in batches:
        for sequences in _unpack_subword_ids(batch["ids"], subwords.id_type):
            for windows in subwords.batches(sequences, shape):
                optimiser.step(windows.inputs, windows.targets, windows.scored)
                n_tokens += np.count_nonzero(windows.scored)
    if n_tokens:
        values = np.append(network.parameters, np.float32(optimiser.steps))
        blocks = np.split(
            values, range(_PARAMETER_BLOCK_SIZE, len(values), _PARAMETER_BLOCK_SIZE)
        )
        weights = np.full(len(blocks), n_tokens)
        yield pa.RecordBatch.from_pydict(
            {"block": np.arange(len(blocks)), "values": blocks, "weight": weights}
        )


def _average_parameter_block(copies: pa.Table) -> pa.Table:
    mean = np.average(
        np.stack(copies["values"].to_numpy()),
        axis=0,
        weights=copies["weight"].to_numpy(),
    )
    return pa.table({"block": copies["block"][:1], "values": [mean]})


def fit_language_model(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    shape: NetworkConfig = NetworkConfig(),
    phase_shares: Sequence[int] = PHASE_SHARES,
    epochs: int = 1,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on every subword in ``encoded_df`` for ``epochs`` epochs.

    A null or empty text contributes only an end-of-text token, and duplicate rows are not deduplicated. Empty input
    returns an untrained network.

    Documents are hash-bucketed into phases with relative sizes ``phase_shares``. In each phase, every task trains a
    replica on its own partition and Spark then averages their parameters. The short early phases give the replicas a
    shared warm start. The resulting weights depend slightly on the partitioning.
    """
    if not 0 < shape.stride <= shape.context or shape.classes < 2 or shape.width % 2:
        raise ValueError(
            "The stride must lie within the context, the width be even, and the classes at least two"
        )
    subwords, shape, token_frequencies = _build_frequency_classes(
        encoded_df, vocabulary, shape
    )
    parameters = init_parameters(shape, token_frequencies, seed)
    steps = 0.0
    bucket = pmod(xxhash64(lit(seed), "doc_id"), sum(phase_shares))
    for low, high in list(pairwise(accumulate(phase_shares, initial=0))) * epochs:
        train_partition = partial(
            _train_replica,
            subwords=subwords,
            shape=shape,
            parameters=parameters,
            steps_before=steps,
        )
        phase_df = encoded_df.where(bucket.between(low, high - 1)).select("ids")
        replicas_df = phase_df.mapInArrow(
            train_partition, "block BIGINT, values ARRAY<FLOAT>, weight BIGINT"
        )
        averaged_blocks = (
            replicas_df.groupBy("block")
            .applyInArrow(
                _average_parameter_block, "block BIGINT, values ARRAY<DOUBLE>"
            )
            .toArrow()
        )
        if len(averaged_blocks):
            values = np.concatenate(
                averaged_blocks.sort_by("block")["values"].to_numpy()
            )
            parameters = values[:-1].astype(np.float32)
            steps = steps + float(values[-1])
    return LanguageModel(shape, parameters, subwords, vocabulary)


def _log10_probabilities(
    sequences: list[np.ndarray], subwords: SubwordMapping, network: Network
) -> np.ndarray:
    totals = (
        np.array([subwords.log_shares.take(ids).sum() for ids in sequences])
        + subwords.log_shares[-1]
    )
    for windows in subwords.batches(sequences, network.shape):
        log_probs = (
            network.log_probabilities(windows.inputs, windows.targets) * windows.scored
        )
        totals += np.bincount(
            windows.texts,
            log_probs @ np.ones(network.shape.stride, log_probs.dtype),
            len(totals),
        )
    return totals / math.log(10)


def score_documents(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text and end-of-text token.

    A null text is treated as empty, so only its end-of-text token is scored. The columns from
    :func:`with_unigram_scores` are included as a baseline. Neither texts nor their subword ids are shuffled.
    """
    subwords = model.subwords
    shape = model.shape
    parameters = model.parameters

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = Network(shape, parameters)
        for packed_ids in batches:
            for sequences in _unpack_subword_ids(packed_ids, subwords.id_type):
                yield pa.array(_log10_probabilities(sequences, subwords, network))

    scored_df = with_unigram_scores(
        encoded_df.withColumn("score", score("ids")).drop("ids"), model.vocabulary
    )
    return scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
