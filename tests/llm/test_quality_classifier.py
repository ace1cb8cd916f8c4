import re
import string
import tracemalloc
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa

from stopwise.llm import quality_classifier
from stopwise.llm.corpus import read_table
from stopwise.llm.cotraining import co_train
from stopwise.llm.quality_classifier import (
    _build_text_features,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from stopwise.llm.queries import quality_scores
from stopwise.llm.sparse_logistic import Features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    random_words,
    stored,
    with_clashing_columns,
)
from tests.support import create_df, collect_rows

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_predicts_held_out_sample_labels(spark, sample_dir):
    # Use the larger sample: rare toxic words are underrepresented in the smaller sample's labelled documents.
    docs_df, labels_df = (
        read_table(spark, Path(sample_dir).with_name("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    rows = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([(row.quality_score >= 0.5) == row.quality for row in rows]) >= 0.97
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) >= 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) <= 0.1
    assert np.mean([row.kept for row in rows if row.toxic]) <= 0.1


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def toxic_lexicon(data_dir: Path) -> set[str]:
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))
    doc_freqs = (Counter(), Counter())
    for doc_id, toxic in stored(data_dir, "labels", "doc_id", "toxic"):
        doc_freqs[toxic].update(set(tokenize(texts[doc_id])))
    return {
        word
        for word, count in doc_freqs[1].items()
        if count >= max(4, 0.85 * (count + doc_freqs[0][word]))
    }


def test_detects_toxic_documents_in_every_language_from_few_labels(spark, sample_dir):
    # Treat an unlabelled document as toxic if it has at least three hits in the larger sample's toxic lexicon.
    lexicon = toxic_lexicon(Path(sample_dir).with_name("sf0.1"))
    labels = dict(stored(sample_dir, "labels", "doc_id", "toxic"))
    scores = dict(
        collect_rows(quality_scores(spark, sample_dir), "doc_id", "toxic_score")
    )
    flags_by_group = {group: [] for group in ("clean", "en", "fr", "de", "es")}
    for doc_id, text, lang in stored(sample_dir, "documents", "doc_id", "text", "lang"):
        toxic = labels.get(doc_id, sum(word in lexicon for word in tokenize(text)) >= 3)
        flags_by_group[lang if toxic else "clean"].append(scores[doc_id] > 0.5)
    flag_rates = {group: np.mean(flags) for group, flags in flags_by_group.items()}
    assert (
        flag_rates.pop("clean") <= 0.01 and min(flag_rates.values()) >= 0.9
    ), flag_rates


def test_pseudo_labels_assign_weight_to_words_absent_from_labelled_data(spark):
    rng = Random(19)
    # Two synthetic spam words come from the same source. Only one appears in labelled documents.
    benign_word, labelled_spam, unlabelled_spam = (
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(3)
    )
    variants = [
        (benign_word, "press"),
        (labelled_spam, "farm"),
        (unlabelled_spam, "farm"),
        ("ordinary", "press"),
    ]
    rows = [
        (" ".join(rng.sample(random_words(rng, 56) + [word] * 4, 60)), source)
        for word, source in variants * 300
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id % 4 != 1)) for doc_id in range(600) if doc_id % 4 != 2],
        LABEL_SCHEMA,
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, ["source"], exchanges=1)
    )
    assert np.mean(collect_rows(scored_df.where("doc_id % 4 = 2"), "text_score")) < 0.1
    assert (
        np.mean(collect_rows(scored_df.where("source = 'press'"), "text_score")) > 0.9
    )


def views(rng, labels, signals) -> list[np.ndarray]:
    return [
        rng.normal(size=(len(labels), 40)) + signal * (2 * labels[:, None] - 1)
        for signal in signals
    ]


def test_co_training_improves_weak_view_with_pseudo_labels():
    rng = np.random.default_rng(6)
    train_labels = np.arange(40) % 2
    test_labels = np.arange(2000) % 2
    train_views, test_views, *pools = (
        views(rng, labels, (0.8, 0.15))
        for labels in (train_labels, test_labels, test_labels, test_labels)
    )
    pool_samplers = [lambda _: pools.pop()] * 2
    baseline, co_trained = (
        co_train(train_views, train_labels, samplers, confidence=0.9)
        for samplers in ([], pool_samplers)
    )
    baseline_accuracy, co_trained_accuracy = (
        np.mean((model.probabilities(test_views)[:, 1] > 0.5) == test_labels)
        for model in (baseline, co_trained)
    )
    assert (
        co_trained.pseudo_labels[1] > 2000
        and co_trained_accuracy > baseline_accuracy + 0.05
    )


def test_uninformative_view_adds_no_pseudo_labels_and_preserves_calibration():
    rng = np.random.default_rng(7)
    labels = np.arange(3000) % 2
    train_views, test_views, pool = (views(rng, labels, (0.15, 0)) for _ in range(3))
    model = co_train(train_views, labels, [lambda _: pool], confidence=0.9)
    combined_probs = model.probabilities(test_views)[:, -1]
    bin_mask = (combined_probs > 0.6) & (combined_probs < 0.9)
    assert (
        model.pseudo_labels[0] == 0
        and abs(combined_probs[bin_mask].mean() - labels[bin_mask].mean()) < 0.05
    )


def test_text_view_learns_unlabelled_corruption_type_from_metadata_view(spark):
    rng = Random(18)
    # Two types of synthetic, deliberately corrupted prose come from the same source. Only one is labelled.
    variants = [(" ", "press", str), ("### ", "farm", str), (" ", "farm", str.upper)]
    rows = [
        (case_fn(separator.join(random_words(rng, 60))), source)
        for separator, source, case_fn in variants * 400
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    labels_df = create_df(
        spark,
        [(doc_id, 1 - doc_id % 3) for doc_id in range(450) if doc_id % 3 < 2],
        LABEL_SCHEMA,
    )
    models = (
        fit_quality_model(docs_df, labels_df, ["source"], exchanges=num_rounds)
        for num_rounds in (0, 2)
    )
    baseline_scores, co_trained_scores = (
        collect_rows(
            score_quality(docs_df.where("doc_id % 3 = 2"), model), "text_score"
        )
        for model in models
    )
    assert np.mean(baseline_scores) > 0.9 and np.mean(co_trained_scores) < 0.1


def test_metadata_view_distinguishes_small_sources_among_many_larger_ones(spark):
    rng = Random(20)
    sources = [f"press{i}" for i in range(70)] * 15 + [
        "labelled farm",
        "unlabelled farm",
    ] * 12
    # The texts of the two small sources are synthetic, deliberately corrupted prose.
    texts = [
        ("### " if "farm" in source else " ").join(random_words(rng, 40))
        for source in sources
    ]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(zip(texts, sources))]
    )
    labels = [(doc_id, 1) for doc_id in range(210)] + [
        (doc_id, 0) for doc_id in range(1050, len(sources), 2)
    ]
    model = fit_quality_model(
        docs_df,
        create_df(spark, labels, LABEL_SCHEMA),
        ["source"],
        exchanges=1,
        confidence=0.8,
    )
    scores = dict(
        collect_rows(score_quality(docs_df, model), "source", "metadata_score")
    )
    assert {source for source, score in scores.items() if score < 0.5} == {
        "labelled farm",
        "unlabelled farm",
    }


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(8)
    # The texts with exclamation marks are synthetic, deliberately corrupted prose.
    texts = [
        (" " if doc_id % 3 else "!! ").join(random_words(rng, rng.randint(30, 90)))
        for doc_id in range(90)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        *((None, text, None) for text in [*EDGE_CASE_TEXTS, "long text " * 200_000]),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    model = fit_quality_model(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), max_labelled=50
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.quality_score <= 1 for row in scored_rows
    )
    assert all(
        row.kept == (row.doc_id % 3 > 0)
        for row in scored_rows
        if row.doc_id is not None
    )
    assert not any(row.kept for row in scored_rows if row.text in EDGE_CASE_TEXTS[:3])
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.kept for row in scored_rows
    )
    assert_clashing_columns_survive(scored_rows)


def test_empty_training_data_gives_neutral_scores_and_keeps_documents(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_rows(
        score_quality(documents(spark, [(1, "text")]), model), "quality_score", "kept"
    ) == [(0.5, True)]


def test_stacking_views_does_not_copy_sparse_features():
    rng = Random(20)
    view = _build_text_features(
        pa.chunked_array([[" ".join(random_words(rng, 2000)) for _ in range(300)]])
    )
    tracemalloc.start()
    stacked_view = Features.stacked([view, view])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * stacked_view.dense.nbytes
    row_mask = np.arange(600) % 7 == 0
    expected = view.totals(1.0 * row_mask[:300] + row_mask[300:])
    assert np.allclose(
        stacked_view.where(row_mask).totals(np.ones(row_mask.sum())), expected
    )


def test_training_rows_are_fetched_in_order_without_holding_features_in_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "FETCH_ROWS", 70, raising=False)
    rng = Random(21)
    docs_df = documents(
        spark,
        [(doc_id, " ".join(random_words(rng, 2000))) for doc_id in range(300)] * 2,
    )
    labels_df = create_df(
        spark,
        [(doc_id, doc_id % 2, 0) for doc_id in range(300)],
        f"{LABEL_SCHEMA}, toxic INT",
    )
    corpus = quality_classifier._read_corpus(docs_df, labels_df, ["source"])
    expected = corpus.documents.distinct().orderBy("lot").toArrow()
    in_memory_view = _build_text_features(expected["text"])
    row_weights = np.arange(300.0)
    tracemalloc.start()
    (view, _), fetched = corpus.labelled(300)
    filtered_view = view.where(row_weights > 0)
    allocated_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert (
        allocated_bytes < sum(block.keys.nbytes for block in in_memory_view.blocks) / 4
    )
    assert fetched["quality"].to_pylist() == expected["quality"].to_pylist()
    assert np.array_equal(
        filtered_view.totals(row_weights[1:]), in_memory_view.totals(row_weights)
    )
