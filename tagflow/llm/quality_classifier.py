"""A document quality classifier co-trained on two feature views: text content and page metadata.

Both models are first trained on the labelled sample. In each co-training round, each model scores the remaining
documents and passes its most confident predictions to the other as pseudo-labels. Finally, each is calibrated on
out-of-fold predictions, and the two calibrated scores are combined. See Blum and Mitchell, "Combining Labeled and
Unlabeled Data with Co-Training" (1998).
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit

from tagflow.llm.batches import get_bytes_and_offsets
from tagflow.llm.corpus import doc_id
from tagflow.llm.labelled import NUM_FOLDS, sample_labelled_rows, text_key
from tagflow.llm.layout import BatchSchema
from tagflow.llm.linear import LinearModel, fit_logistic, sigmoid
from tagflow.llm.quality_views import (
    CONTENT_FEATURES,
    FEATURE_TYPE,
    METADATA_FEATURES,
    extract_features,
    feature_inputs,
)
from tagflow.sources.scratch import materialize, scratch_scope

# Maximum number of labelled documents used for training.
MAX_LABELLED = 10_000

_VIEWS = (CONTENT_FEATURES, METADATA_FEATURES)
_L2_PENALTY = 0.1
_PSEUDO_LABEL_WEIGHT = 0.25
_CANDIDATE_SCHEMA = BatchSchema(
    teacher=pa.int32(),
    target=pa.int32(),
    margin=pa.float64(),
    text_key=pa.int64(),
    features=pa.binary(),
)


class _TrainingSet(NamedTuple):
    """Training data for one view. Pseudo-labelled rows do not belong to any fold."""

    features: np.ndarray
    targets: np.ndarray
    text_keys: np.ndarray
    folds: np.ndarray

    def fit(self, held_out_fold: int = NUM_FOLDS) -> LinearModel:
        sample_weights = np.where(
            self.folds < 0, _PSEUDO_LABEL_WEIGHT, self.folds != held_out_fold
        )
        return fit_logistic(self.features, self.targets, sample_weights, _L2_PENALTY)


class QualityModel(NamedTuple):
    """An ensemble of the content and metadata views, with each view's model, calibration and pseudo-label count."""

    views: list[LinearModel]
    calibrations: list[LinearModel]
    combination: LinearModel
    pseudo_labels: list[int]

    def column(self) -> Column:
        """Return a struct of high-quality probabilities: `content_score`, `metadata_score` and `quality_score`."""
        names = ["content_score", "metadata_score", "quality_score"]

        @arrow_udf(", ".join(f"{name} double" for name in names))
        def score(inputs: pa.Array) -> pa.Array:
            features = extract_features(inputs).astype(float)
            raw_log_odds = [
                model.log_odds(features[:, view])
                for model, view in zip(self.views, _VIEWS, strict=True)
            ]
            calibrated = _calibrate_log_odds(raw_log_odds, self.calibrations)
            return pa.StructArray.from_arrays(
                map(sigmoid, [*calibrated.T, self.combination.log_odds(calibrated)]),
                names,
            )

        return score(feature_inputs())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = MAX_LABELLED,
    exchanges: int = 3,
    per_exchange: int = 500,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on at most `max_labelled` labelled documents; see `sample_labelled_rows` for label edge cases.

    In each of the `exchanges` rounds, each view pseudo-labels about `per_exchange` texts, stratified to match the
    class distribution of the labels. Only predictions with a probability of at least `confidence` qualify.
    Features are computed once for all documents, and every round scans all of them. With no negative examples,
    every document is classified as high quality.
    """

    @arrow_udf("binary")
    def featurize(inputs: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_features(inputs)], pa.binary()
        )

    with scratch_scope(docs.sparkSession):
        features_df = docs.select(
            doc_id(), text_key(), featurize(feature_inputs()).alias("features")
        )
        corpus_df = materialize(features_df)
        sample_df = sample_labelled_rows(
            corpus_df, labels, [label], max_labelled
        ).withColumn("target", col("targets")[0])
        labelled_set = _to_training_set(sample_df.toArrow())
        train_sets = [
            labelled_set._replace(features=labelled_set.features[:, view])
            for view in _VIEWS
        ]
        class_priors = np.bincount(labelled_set.targets, minlength=2) / max(
            len(labelled_set.targets), 1
        )
        quotas = [math.ceil(per_exchange * prior) for prior in class_priors]
        for _ in range(exchanges if all(quotas) else 0):
            candidates_df = _generate_pseudo_label_candidates(
                corpus_df, train_sets, quotas, math.log(confidence / (1 - confidence))
            )
            train_sets = _add_pseudo_labels(
                train_sets,
                _select_top_candidates(materialize(candidates_df), quotas).toArrow(),
            )
    return _fit_calibrated_ensemble(train_sets, labelled_set)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row, returning `doc_id`, `quality_score`, the `kept` flag and the scores of the two views.

    Full texts are scored without a shuffle. A null text is treated as empty, a null language or source is treated
    as its own category, and a null or negative `n_chars` falls back to the text length. The threshold is
    inclusive. Each input row produces one output row, even if its id is null or duplicated. Other columns are
    ignored. Empty input produces empty output.
    """
    meets_threshold = (col("scores.quality_score") >= threshold).alias("kept")
    return docs.select(doc_id(), model.column().alias("scores")).select(
        "doc_id",
        "scores.quality_score",
        meets_threshold,
        "scores.content_score",
        "scores.metadata_score",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` keeps, preserving all input columns regardless of name."""
    return docs.filter(model.column()["quality_score"] >= threshold)


def _generate_pseudo_label_candidates(
    corpus_df: DataFrame,
    train_sets: list[_TrainingSet],
    quotas: list[int],
    min_margin: float,
) -> DataFrame:
    """Return each `teacher` model's highest-confidence distinct texts per batch.

    Texts already in the other view's training set are excluded.
    """
    teachers = [train_set.fit() for train_set in train_sets]
    other_view_keys = [train_set.text_keys for train_set in reversed(train_sets)]

    def generate_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first_indices = np.unique(
                batch["text_key"].to_numpy(), return_index=True
            )
            features, rows = _to_feature_matrix(batch["features"])[first_indices], []
            for teacher, (model, view) in enumerate(zip(teachers, _VIEWS, strict=True)):
                log_odds = model.log_odds(features[:, view])
                is_new = ~np.isin(keys, other_view_keys[teacher])
                for target, margins in enumerate([-log_odds, log_odds]):
                    eligible = np.flatnonzero(is_new & (margins >= min_margin))
                    top_indices = eligible[
                        np.argsort(-margins[eligible], kind="stable")[: quotas[target]]
                    ]
                    rows += [
                        (teacher, target, margins[i], keys[i], features[i].tobytes())
                        for i in top_indices
                    ]
            yield _CANDIDATE_SCHEMA.batch(rows)

    return corpus_df.select("text_key", "features").mapInArrow(
        generate_candidates, _CANDIDATE_SCHEMA.spark
    )


def _select_top_candidates(candidates_df: DataFrame, quotas: list[int]) -> DataFrame:
    """Select the top candidates by margin per teacher and class. Only keys are ranked, so few features are shuffled."""
    key_cols = ["teacher", "text_key"]
    margins_df = candidates_df.groupBy(*key_cols, "target").agg(
        F.max("margin").alias("margin")
    )
    top_key_dfs = [
        margins_df.filter(f"teacher = {teacher} AND target = {target}")
        .orderBy(desc("margin"), "text_key")
        .limit(quota)
        for teacher in range(len(_VIEWS))
        for target, quota in enumerate(quotas)
    ]
    selected_df = candidates_df.join(
        broadcast(reduce(DataFrame.union, top_key_dfs)), key_cols, "semi"
    )
    return selected_df.dropDuplicates(key_cols).withColumn("fold", lit(-1))


def _add_pseudo_labels(
    train_sets: list[_TrainingSet], selected: pa.Table
) -> list[_TrainingSet]:
    """Extend each view's training set with the examples pseudo-labelled by the other view."""
    augmented_sets = []
    for view_index, (train_set, view) in enumerate(
        zip(train_sets, _VIEWS, strict=True)
    ):
        pseudo_labelled = _to_training_set(
            selected.filter(selected["teacher"].to_numpy() != view_index)
        )
        pseudo_labelled = pseudo_labelled._replace(
            features=pseudo_labelled.features[:, view]
        )
        augmented_sets.append(
            _TrainingSet(
                *map(np.concatenate, zip(train_set, pseudo_labelled, strict=True))
            )
        )
    return augmented_sets


def _fit_calibrated_ensemble(
    train_sets: list[_TrainingSet], labelled_set: _TrainingSet
) -> QualityModel:
    """Fit per-view Platt scaling and the ensemble weights on out-of-fold predictions of the ground-truth labels."""
    row_indices = np.arange(len(labelled_set.targets))
    out_of_fold_log_odds = [
        np.array(
            [
                train_set.fit(fold).log_odds(train_set.features)
                for fold in range(NUM_FOLDS)
            ]
        )[labelled_set.folds, row_indices]
        for train_set in train_sets
    ]

    def fit_on_labels(features: np.ndarray) -> LinearModel:
        return fit_logistic(
            features, labelled_set.targets, np.ones(len(row_indices)), ridge=1.0
        )

    calibrations = [
        fit_on_labels(log_odds[:, None]) for log_odds in out_of_fold_log_odds
    ]
    pseudo_label_counts = [
        len(train_set.targets) - len(row_indices) for train_set in train_sets
    ]
    view_models = [train_set.fit() for train_set in train_sets]
    return QualityModel(
        view_models,
        calibrations,
        fit_on_labels(_calibrate_log_odds(out_of_fold_log_odds, calibrations)),
        pseudo_label_counts,
    )


def _calibrate_log_odds(
    log_odds: list[np.ndarray], calibrations: list[LinearModel]
) -> np.ndarray:
    return np.column_stack(
        [
            calibrator.log_odds(raw[:, None])
            for raw, calibrator in zip(log_odds, calibrations, strict=True)
        ]
    )


def _to_training_set(table: pa.Table) -> _TrainingSet:
    table = table.sort_by("text_key")
    features = _to_feature_matrix(table["features"].combine_chunks()).astype(float)
    return _TrainingSet(
        features, *(table[name].to_numpy() for name in ("target", "text_key", "fold"))
    )


def _to_feature_matrix(serialized_features: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_offsets(serialized_features)[0]
        .view(FEATURE_TYPE)
        .reshape(-1, METADATA_FEATURES.stop)
    )
