"""Test the toxicity classifier chain and the co-trained quality model on held-out data and edge cases."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32

from tagflow.llm import corpus as tables
from tagflow.llm.labelled import sample_labelled_rows, text_key
from tagflow.llm.linear import SparseRows, fit_logistic, sigmoid
from tagflow.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tagflow.llm.toxicity import drop_toxic, fit_toxicity_chain, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.rows import to_multiset, make_df_from_tuples

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [(1, 0, 0), (4, 0, 1), (4, 1, 0), (10, 1, 0), (12, 1, 0), (13, 1, 1)]
EDGE_CASE_LABELS += [(6, None, None), (None, 0, 1), (99, 0, 1)]
CLASSIFIERS = pytest.mark.parametrize(
    ("fit", "score", "drop"),
    [
        (fit_toxicity_chain, score_toxicity, drop_toxic),
        (fit_quality_model, score_quality, drop_low_quality),
    ],
    ids=["toxicity", "quality"],
)


def split_by_text(spark, data_dir, training_percent):
    """Return the documents with their train and test labels, split by text hash to prevent leakage."""
    docs = tables.load_documents(spark, data_dir)
    labels = tables.load_labels(spark, data_dir).join(
        docs.select("doc_id", (crc32("text") % 100).alias("draw")), "doc_id"
    )
    return (
        docs,
        labels.where(col("draw") < training_percent),
        labels.where(col("draw") >= training_percent),
    )


def test_dense_and_sparse_fits_converge_to_same_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 6)) * (rng.random((500, 6)) < 0.5)
    targets = rng.random(500) < sigmoid(features @ np.arange(6) - 1)
    sparse = SparseRows(*features.nonzero(), features[features != 0], features.shape)
    for matrix in (features, sparse):
        model = fit_logistic(matrix, targets, np.ones(500), ridge=2)
        gradient = (
            features.T @ (sigmoid(model.log_odds(features)) - targets)
            + 2 * model.weights
        )
        assert np.abs(gradient).max() < 0.05


def test_sample_respects_size_limit_and_resolves_edge_case_labels(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS).select("doc_id", text_key())
    labels = make_df_from_tuples(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)
    sample = sample_labelled_rows(docs, labels, ["toxic"], max_labelled=100).collect()
    assert sorted((row.doc_id, *row.targets) for row in sample) == [
        (1, 0),
        (4, 1),
        (10, 0),
        (12, 0),
        (13, 1),
    ]
    assert sample_labelled_rows(docs, labels, ["toxic"], max_labelled=3).count() == 3


def test_toxicity_chain_has_high_recall_and_few_false_positives(spark, data_root):
    docs, train_labels, test_labels = split_by_text(spark, str(data_root / "sf0.1"), 70)
    chain = fit_toxicity_chain(docs, train_labels)
    # Low-quality documents derived from toxic text keep the toxic label but often lose all the offending words.
    eval_labels = test_labels.where("toxic = 0 OR quality = 1")
    confusion = to_multiset(
        score_toxicity(docs, chain)
        .select("doc_id", "kept")
        .join(eval_labels, "doc_id"),
        "toxic",
        "kept",
    )
    assert len(chain.categories) == 5
    assert confusion[1, False] / (confusion[1, False] + confusion[1, True]) > 0.94
    assert confusion[0, False] / confusion[0, True] < 0.005


def test_chain_uses_earlier_categories_as_features(spark):
    # The insults and threats are made-up words. Every threat co-occurs with an insult.
    label_rows = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 8 == 0)) for doc_id in range(400)
    ]
    texts = [
        (
            doc_id,
            generate_text(doc_id) + f" Grumfox{doc_id}!" * insult + " zorblat" * threat,
        )
        for doc_id, insult, threat in label_rows
    ]
    labels = make_df_from_tuples(
        spark, label_rows, "doc_id long, insult int, threat int"
    ).withColumn("toxic", col("insult"))
    chain = fit_toxicity_chain(
        make_corpus(spark, texts), labels, categories=["insult", "threat"]
    )
    assert [len(model.weights) - len(chain.markers) for model in chain.models] == [
        0,
        1,
        2,
    ]
    assert chain.models[2].weights[-2] > 0.5
    predictions = (
        chain.probabilities(
            pa.array(
                [
                    generate_text(500),
                    generate_text(501, 50_000) + " grumfoxes",
                    "grumfox, ZORBLAT",
                ]
            )
        )
        > 0.5
    )
    assert predictions.tolist() == [
        [False, False, False],
        [True, False, True],
        [True, True, True],
    ]


def test_toxicity_score_increases_with_marker_count_and_ignores_harmless_stem(spark):
    # The insults are made-up words prefixed with "grum", which also appears on its own in every text.
    texts = [
        (doc_id, f"{generate_text(doc_id)} grum" + f" grum{doc_id}" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = make_df_from_tuples(
        spark,
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(400)],
        LABEL_SCHEMA,
    )
    chain = fit_toxicity_chain(make_corpus(spark, texts), labels)
    test_texts = pa.array(["", "grum " * 50, "grumble", "grumble grumpy grumble"])
    empty_score, stem_score, one_marker_score, three_marker_score = chain.probabilities(
        test_texts
    )[:, -1]
    assert empty_score == stem_score < 0.5 < one_marker_score < three_marker_score


def test_co_trained_quality_model_is_accurate_with_few_labels(spark, sample_dir):
    docs, train_labels, test_labels = split_by_text(spark, sample_dir, 35)
    model = fit_quality_model(docs, train_labels, per_exchange=100)
    scores = score_quality(docs, model).join(test_labels, "doc_id").toPandas()
    assert all(100 < count <= 3 * 101 for count in model.pseudo_labels)
    assert (scores.kept == scores.quality).mean() > 0.98
    for score_column, max_relative_mse in [
        ("metadata_score", 0.7),
        ("content_score", 0.15),
        ("quality_score", 0.15),
    ]:
        assert (
            (scores[score_column] - scores.quality) ** 2
        ).mean() < max_relative_mse * scores.quality.var()


@CLASSIFIERS
def test_scores_every_edge_case_row(spark, texts, fit, score, drop):
    docs = make_corpus(spark, texts)
    model = fit(docs, make_df_from_tuples(spark, EDGE_CASE_LABELS, LABEL_SCHEMA))
    scores = score(docs, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in texts
    )
    assert all(0 <= row[1] <= 1 for row in scores)
    filtered = drop(docs, model)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered, "doc_id") == Counter(
        (row.doc_id,) for row in scores if row.kept
    )


@CLASSIFIERS
@pytest.mark.parametrize(
    "labels", [[], [(10, 1, 0), (12, 1, 0)]], ids=["no labels", "one class"]
)
def test_keeps_all_rows_without_toxic_or_low_quality_labels(
    spark, labels, fit, score, drop
):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    assert drop(
        docs, fit(docs, make_df_from_tuples(spark, labels, LABEL_SCHEMA))
    ).count() == len(EDGE_CASE_TEXTS)
