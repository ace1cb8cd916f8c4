import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from stopwise.llm import attention
from stopwise.llm.attention import (
    Adam,
    Network,
    NetworkConfig,
    build_windows,
    init_parameters,
)
from stopwise.llm.lm_scoring import fit_language_model, score_documents
from stopwise.llm.queries import language_model_scores
from stopwise.llm.vocabulary import build_vocabulary, encode_documents, read_ranks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lower,
    random_words,
    stored,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

SMALL_SHAPE = NetworkConfig(embeddings=7, width=4, classes=5, context=6, stride=4)
UNIGRAM_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def expected_unigram_rows(train_docs, docs) -> list[tuple]:
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    total = counts.total()
    rows = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                total,
                score,
            )
        )
    return rows


def train_and_score(train_df, docs_df, **options):
    vocabulary = build_vocabulary(train_df, **options)
    model = fit_language_model(encode_documents(train_df, vocabulary), vocabulary)
    return score_documents(encode_documents(docs_df, vocabulary), model)


@pytest.fixture
def network() -> Network:
    return Network(
        SMALL_SHAPE, 5 * init_parameters(SMALL_SHAPE, np.full(5, 0.2), seed=1)
    )


def test_fast_exp_approximates_exact_exp():
    logits = np.linspace(-30, 30, 1001, dtype=np.float32)
    approx_exp = attention.exponentials(
        logits * attention.LOGIT_SCALE + attention.LOGIT_SHIFT
    )
    assert approx_exp / np.exp(logits) == pytest.approx(1.03, abs=0.032)


def test_gradient_matches_finite_differences(network, monkeypatch):
    def exact_exp(scaled_logits):
        return np.exp((scaled_logits - attention.LOGIT_SHIFT) / attention.LOGIT_SCALE)

    monkeypatch.setattr(attention, "exponentials", exact_exp)
    network, rng = Network(
        SMALL_SHAPE, network.parameters.astype(np.float64)
    ), np.random.default_rng(13)
    inputs = rng.integers(7, size=(9, 6))
    targets = rng.integers(5, size=(9, 4))
    loss_mask = rng.random((9, 4)) < 0.8

    def loss(delta):
        return (
            -Network(SMALL_SHAPE, network.parameters + delta)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-5
        for step in np.eye(len(network.parameters)) * 1e-5
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_predictions_are_normalized_and_causal(network):
    inputs = np.tile(np.arange(6), (5, 1))
    all_classes = np.repeat(np.arange(5)[:, None], 4, axis=1)
    baseline = network.log_probabilities(inputs, all_classes)
    assert np.exp(baseline).sum(axis=0) == pytest.approx(1)
    inputs[:, 4] = 6
    assert (network.log_probabilities(inputs, all_classes) == baseline).all(
        axis=0
    ).tolist() == [True, True, False, False]


def test_overlapping_windows_score_each_token_once():
    sizes = [0, 1, 3, 4, 5, 0, 5000]
    offsets = np.cumsum([0, *sizes])
    scored = []
    for batch in build_windows(
        np.split(np.arange(offsets[-1]), offsets[1:-1]), -1, SMALL_SHAPE
    ).batches():
        for doc_index, inputs, targets, mask in zip(*batch):
            scored += [
                (doc_index, *inputs[pos : pos + 3], targets[pos])
                for pos in np.flatnonzero(mask)
            ]
    padded = [
        [-1, -1, -1, *range(start, end), -1] for start, end in zip(offsets, offsets[1:])
    ]
    expected = [
        (doc_index, *tokens[pos : pos + 4])
        for doc_index, tokens in enumerate(padded)
        for pos in range(len(tokens) - 3)
    ]
    assert sorted(scored) == sorted(expected)


def test_attention_learns_to_copy_earlier_tokens():
    config = SMALL_SHAPE._replace(width=8)
    rng = np.random.default_rng(14)
    network = Network(config, init_parameters(config, np.full(5, 0.2), seed=2))
    optimizer = Adam(network, steps_before=0)
    for inputs in rng.integers(5, size=(400, 64, 6)):
        held_out_log_prob = network.log_probabilities(inputs, inputs[:, :4]).mean()
        optimizer.step(inputs, inputs[:, :4], np.ones((64, 4), dtype=bool))
    assert math.exp(held_out_log_prob) > 0.9


def test_sample_has_exact_counts_and_similar_train_and_held_out_scores(
    spark, sample_dir
):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    rows = language_model_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected = expected_unigram_rows(
        [row for row in docs if row[0] not in held_out_ids], docs
    )
    assert_same_rows(
        [tuple(row[name] for name in UNIGRAM_COLUMNS) for row in rows], expected
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    train_median, held_out_median = (
        np.median(
            [row.score / row.n_tokens for row in rows if row.held_out == is_held_out]
        )
        for is_held_out in (False, True)
    )
    assert held_out_median == pytest.approx(train_median, rel=0.05)


def test_model_averaging_across_partitions_learns_word_order(spark):
    rng = Random(15)
    sentences = [random_words(rng, 6) for _ in range(8)]
    texts = [
        [word for sentence in rng.choices(sentences, k=60) for word in sentence]
        for _ in range(1500)
    ]
    train_df = documents(spark, enumerate(map(" ".join, texts[1:]))).repartition(3)
    eval_docs = [
        (0, " ".join(texts[0])),
        (1, " ".join(rng.sample(texts[0], len(texts[0])))),
    ]
    scores = dict(
        collect_rows(
            train_and_score(train_df, documents(spark, eval_docs)), "doc_id", "score"
        )
    )
    assert 0 > scores[0] > 0.8 * scores[1]


def test_context_disambiguates_subwords_with_shared_prefix(spark):
    rng = Random(18)
    bigrams = [
        f"{context} {word}"
        for context, word in zip(
            "abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba"
        )
    ]
    bigrams += ["red thing", "blue things"]
    texts = [" ".join(rng.choices(bigrams, k=400)) for _ in range(2000)]
    eval_df = documents(
        spark, [(0, "red thing blue things " * 20), (1, "red things blue thing " * 20)]
    )
    train_df = documents(spark, enumerate(texts)).coalesce(1)
    scores = dict(collect_rows(train_and_score(train_df, eval_df), "doc_id", "score"))
    assert scores[0] > scores[1] + 40


def test_each_training_subword_maps_to_a_distinct_token(spark):
    words = [
        subword.decode()
        for subword in read_ranks()
        if subword[:1] == b" " and subword[1:].isalpha() and subword.islower()
    ]
    docs_df = documents(spark, [(0, "".join(words[:5000]))])
    vocabulary = build_vocabulary(docs_df)
    model = fit_language_model(encode_documents(docs_df, vocabulary), vocabulary)
    assert model.shape.embeddings == sum(model.shape.class_sizes) == 5002
    assert np.bincount(
        model.subwords.tokens, np.exp(model.subwords.log_shares)
    ) == pytest.approx(1)


def test_hierarchical_softmax_is_normalized_and_all_layer_gradients_match_finite_differences(
    monkeypatch,
):
    def exact_exp(scaled_logits):
        return np.exp((scaled_logits - attention.LOGIT_SHIFT) / attention.LOGIT_SCALE)

    monkeypatch.setattr(attention, "exponentials", exact_exp)
    monkeypatch.setattr(attention, "_MAX_MEMBER_LOGITS", 20)
    config = SMALL_SHAPE._replace(classes=3, class_sizes=(1, 2, 4), feed_forward=6)
    rng = np.random.default_rng(19)
    parameters = 5 * init_parameters(config, np.full(7, 1 / 7), seed=3).astype(
        np.float64
    )
    inputs = rng.integers(7, size=(9, 6))
    targets = rng.integers(7, size=(9, 4))
    network = Network(config, parameters)
    loss_mask = rng.random((9, 4)) < 0.8
    token_log_probs = [
        network.log_probabilities(inputs, np.full((9, 4), token)) for token in range(7)
    ]
    assert np.exp(token_log_probs).sum(axis=0) == pytest.approx(1)

    def loss(delta):
        return (
            -Network(config, parameters + delta)
            .log_probabilities(inputs, targets)[loss_mask]
            .mean()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-5 for step in np.eye(len(parameters)) * 1e-5
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


@pytest.mark.parametrize("common_bytes", [0, 2000])
def test_scores_edge_case_rows_when_few_or_no_words_are_broadcast(spark, common_bytes):
    rng = Random(16)
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(random_words(rng, size)) for size in (40_000, 30, 30, 30)),
            ]
        )
    ]
    docs += [docs[4], (None, "one never-seen"), (4, "another text")]
    input_dfs = (
        with_clashing_columns(documents(spark, doc_rows))
        for doc_rows in (docs[:-5], docs)
    )
    rows = collect_rows(
        train_and_score(*input_dfs, common_bytes=common_bytes),
        *UNIGRAM_COLUMNS,
        "score",
    )
    assert_same_rows([row[:-1] for row in rows], expected_unigram_rows(docs[:-5], docs))
    assert all(-math.inf < row[-1] < 0 for row in rows)


def test_token_ids_decode_to_normalized_text(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(Random(17), 3000))]
    vocabulary = build_vocabulary(documents(spark, [(0, texts[-1])]), common_bytes=2000)
    subword_by_rank = {rank: subword for subword, rank in read_ranks().items()}
    for doc_id, ids in collect_rows(
        encode_documents(documents(spark, enumerate(texts)), vocabulary),
        "doc_id",
        "ids",
    ):
        text_bytes = b"".join(
            subword_by_rank[rank] for rank in np.frombuffer(ids, vocabulary.id_type)
        )
        assert text_bytes.decode() == "".join(
            f" {word}" for word in words_of(ascii_lower(texts[doc_id]))
        )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert train_and_score(empty_df, empty_df).isEmpty()
    assert collect_rows(
        train_and_score(empty_df, documents(spark, [(1, "a b")])), *UNIGRAM_COLUMNS
    ) == [(1, 3, 0, 0, 0.0)]
