"""Toxicity classifier chain: one linear model per category, each using earlier models' predictions as features.

The features are marker terms: words and word stems that are far more frequent in toxic documents than in clean
ones. Each feature is the term's sublinear (log) term frequency, weighted by the log of that frequency ratio. Later
models are trained on out-of-fold probabilities from earlier ones, so their training inputs are as noisy as the
inputs they receive at inference time.

See Read et al., "Classifier Chains for Multi-label Classification" (2009).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    element_at,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tagflow.llm.batches import (
    Interned,
    dictionary_encode_lists,
    sizes_to_offsets,
    split_words,
    rebatch_by_text_size,
    iter_text_ranges,
)
from tagflow.llm.corpus import doc_id, valid_utf8_text
from tagflow.llm.labelled import NUM_FOLDS, sample_labelled_rows, text_key
from tagflow.llm.linear import LinearModel, SparseRows, fit_logistic, sigmoid
from tagflow.sources.scratch import materialize_with_metrics

# Maximum number of labelled documents used for training.
MAX_LABELLED = 20_000
# Maximum number of clusters of toxic documents, used when the labels have no categories.
CLUSTERED_CATEGORIES = 4

_STEM_LENGTHS = range(4, 9)
# A marker must be at least this many times as frequent in toxic documents, and pass a G-test at p < 0.0005.
_MIN_LIFT = 10
_MIN_G_STATISTIC = 12.1
_L2_PENALTY = 4.0
_KMEANS_ITERATIONS = 10
_BLOCK_BYTES = 2 * 2**20


class ToxicityChain(NamedTuple):
    """A fitted classifier chain with one model per category, in chain order. The last predicts overall toxicity."""

    categories: list[str]
    markers: pa.Array
    models: list[LinearModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        features = _build_feature_matrix(
            _find_markers(texts, self.markers), len(self.markers)
        )
        predictions = []
        for model in self.models:
            predictions.append(sigmoid(model.log_odds(features)))
            features = features.with_column(predictions[-1])
        return np.column_stack(predictions)

    def column(self) -> Column:
        """Return an array column of probabilities for the full `text`, in the order of `categories`."""

        @arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            block_scores = [
                self.probabilities(texts[start:end])
                for start, end in iter_text_ranges(texts, _BLOCK_BYTES)
            ]
            return _as_list_array(np.concatenate(block_scores))

        return score(valid_utf8_text())


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] | int = CLUSTERED_CATEGORIES,
    overall: str = "toxic",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityChain:
    """Fit a classifier chain on at most `max_labelled` documents. See `sample_labelled_rows` for label edge cases.

    `categories` lists the label columns in chain order, and the `overall` column is appended last. If the labels
    have no categories, pass an integer instead: toxic documents are then grouped by their markers into at most
    that many clusters, each named after its most frequent marker. With no toxic training examples, no document
    is classified as toxic.
    """
    label_names = [overall] if isinstance(categories, int) else [*categories, overall]
    keyed_docs = docs.select(doc_id(), text_key(), valid_utf8_text().alias("text"))
    sample = sample_labelled_rows(
        keyed_docs, labels, label_names, max_labelled
    ).withColumn("is_toxic", array_max("targets"))
    sample, class_totals = materialize_with_metrics(
        sample, *_training_fold_sums(lit(1))
    )
    marker_table = _select_marker_terms(sample, class_totals).toArrow().sort_by("term")
    markers = marker_table["term"].combine_chunks()

    @arrow_udf("array<struct<code: int, uses: int>>")
    def find_markers(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_markers(texts[start:end], markers)
                for start, end in iter_text_ranges(texts, _BLOCK_BYTES)
            ]
        )

    train_table = (
        sample.select("doc_id", "fold", "targets", find_markers("text").alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_feature_matrix(
        train_table["found"].combine_chunks(), len(markers)
    )
    targets = _as_matrix(train_table["targets"], len(label_names))
    if isinstance(categories, int):
        cluster_masks = _cluster_toxic_documents(
            features, targets[:, -1] > 0, categories
        )
        label_names = [
            markers[int(np.argmax(features.T @ mask))].as_py() for mask in cluster_masks
        ] + label_names
        targets = np.column_stack([*cluster_masks, targets])
    models = _fit_chain(
        features,
        targets,
        train_table["fold"].to_numpy(),
        _as_matrix(marker_table["strengths"], NUM_FOLDS + 1),
    )
    return ToxicityChain(label_names, markers, models)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `toxicity`, the `toxic` and `kept` flags, and `category_scores` for each row.

    Full texts are scored without a shuffle. Null and empty texts get the same score as any text with no markers.
    A row scoring exactly `threshold` is `kept`, not `toxic`. Each input row produces one output row, even if its
    id is null or duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    toxicity = element_at("scores", -1)
    return docs.select(doc_id(), chain.column().alias("scores")).select(
        "doc_id",
        toxicity.alias("toxicity"),
        (toxicity > threshold).alias("toxic"),
        (toxicity <= threshold).alias("kept"),
        F.slice("scores", 1, len(chain.categories) - 1).alias("category_scores"),
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` marks as `kept`, preserving all input columns regardless of name."""
    return docs.filter(element_at(chain.column(), -1) <= threshold)


def _fit_chain(
    features: SparseRows,
    targets: np.ndarray,
    folds: np.ndarray,
    feature_scales: np.ndarray,
) -> list[LinearModel]:
    """Fit each category once per held-out fold, to get out-of-fold features for later models, then on all rows."""
    models = []
    for target in targets.T:
        oof_predictions = np.zeros(len(target))
        for fold, scale in enumerate(feature_scales.T):
            scaled_features = features._replace(
                values=features.values * scale[features.columns]
            )
            weights, bias = fit_logistic(
                scaled_features, target, (folds != fold).astype(float), _L2_PENALTY
            )
            model = LinearModel(weights * scale, bias)
            oof_predictions = np.where(
                folds == fold, sigmoid(model.log_odds(features)), oof_predictions
            )
        models.append(model)
        features = features.with_column(oof_predictions)
        feature_scales = np.vstack(
            [feature_scales, feature_scales.max(axis=0, initial=1)]
        )
    return models


def _select_marker_terms(sample: DataFrame, class_totals: Sequence[int]) -> DataFrame:
    """Return each `term` with its `strengths`: one log ratio per training split, then one for the full sample.

    Terms that do not qualify as a marker in any of these are dropped.
    """
    term_counts = sample.select("text", "fold", "is_toxic").mapInArrow(
        _count_terms, "term string, fold long, is_toxic long, docs long"
    )
    fold_sums = term_counts.groupBy("term").agg(
        array(*_training_fold_sums(col("docs"))).alias("sums")
    )
    log_ratios = [
        _marker_log_ratio(
            col("sums")[i], col("sums")[i + 1], class_totals[i], class_totals[i + 1]
        )
        for i in range(0, len(class_totals), 2)
    ]
    return fold_sums.select("term", array(*log_ratios).alias("strengths")).filter(
        array_max("strengths") > 0
    )


def _training_fold_sums(docs: Column) -> list[Column]:
    """Build aggregates of the toxic and clean document counts, in that order, with each fold held out.

    The last fold index matches no rows, so its pair covers the full sample.
    """
    return [
        coalesce(
            F.sum(when((col("fold") != fold) & (col("is_toxic") == is_toxic), docs)),
            lit(0),
        )
        for fold in range(NUM_FOLDS + 1)
        for is_toxic in (1, 0)
    ]


def _marker_log_ratio(
    toxic_count: Column, clean_count: Column, total_toxic: int, total_clean: int
) -> Column:
    """Return the smoothed log ratio of a term's toxic to clean document frequency, or 0 if it is not a marker."""
    if not total_toxic or not total_clean:
        return lit(0.0)

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (toxic_count + clean_count) * (
            class_total / (total_toxic + total_clean)
        )
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0)

    meets_min_lift = toxic_count / total_toxic >= _MIN_LIFT * clean_count / total_clean
    is_marker = meets_min_lift & (
        g_test_term(toxic_count, total_toxic) + g_test_term(clean_count, total_clean)
        >= _MIN_G_STATISTIC
    )
    return when(
        is_marker, log1p(toxic_count / total_toxic * total_clean / (clean_count + 1))
    ).otherwise(0.0)


def _cluster_toxic_documents(
    features: SparseRows, is_toxic: np.ndarray, max_clusters: int
) -> list[np.ndarray]:
    """Cluster toxic documents with spherical k-means and return one boolean mask per cluster.

    Each cluster is seeded with the remaining documents that contain the most frequent marker among them.
    """
    cluster_masks, remaining = [], is_toxic
    while (
        len(cluster_masks) < max_clusters
        and (marker_totals := features.T @ remaining).any()
    ):
        cluster_masks.append(
            remaining
            & (features @ (np.arange(len(marker_totals)) == marker_totals.argmax()) > 0)
        )
        is_common_marker = features.T @ cluster_masks[-1] > cluster_masks[-1].sum() / 10
        remaining = remaining & (features @ is_common_marker == 0)
    for _ in range(_KMEANS_ITERATIONS if cluster_masks else 0):
        centroids = [features.T @ mask for mask in cluster_masks]
        similarities = np.array(
            [features @ centroid / np.linalg.norm(centroid) for centroid in centroids]
        )
        assignments = np.where(
            is_toxic & similarities.any(axis=0), similarities.argmax(axis=0), -1
        )
        cluster_masks = [
            assignments == cluster_id
            for cluster_id in np.unique(assignments[assignments >= 0])
        ]
    return cluster_masks


def _extract_words_and_stems(tokens: pa.Array) -> Interned:
    """Return the lowercase words in each token and their prefix stems (suffixed with `*`), dictionary-encoded.

    Stems are proper prefixes, so a harmless word does not dilute the signal of longer words that start with it.
    """
    words = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    flat_words = words.flatten()
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(flat_words, 0, length), "*", ""
        )
        for length in _STEM_LENGTHS
    ]
    is_long_enough = pc.utf8_length(flat_words).to_numpy()[:, None] > (
        0,
        *_STEM_LENGTHS,
    )
    word_idx, form_idx = np.nonzero(is_long_enough)
    offsets = sizes_to_offsets(is_long_enough.sum(axis=1))[words.offsets.to_numpy()]
    return dictionary_encode_lists(
        pa.ListArray.from_arrays(
            offsets,
            pa.concat_arrays([flat_words, *stems]).take(
                form_idx * len(flat_words) + word_idx
            ),
        )
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts by term, fold and class."""
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        tokens = split_words(block["text"])
        terms = _extract_words_and_stems(tokens.distinct)
        term_counts = _count_codes(
            tokens.expand(pa.ListArray.from_arrays(terms.offsets, terms.codes))
        )
        doc_metadata = block.drop_columns("text").take(
            term_counts.value_parent_indices()
        )
        doc_terms = doc_metadata.append_column("code", term_counts.values.field("code"))
        doc_counts = (
            pa.table(doc_terms)
            .group_by(["code", "fold", "is_toxic"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        columns = [
            terms.distinct.take(doc_counts["code"]),
            doc_counts["fold"],
            doc_counts["is_toxic"].cast(pa.int64()),
        ]
        yield from pa.table(
            [*columns, doc_counts["count_all"]], ["term", "fold", "is_toxic", "docs"]
        ).to_batches()


def _find_markers(texts: pa.Array, markers: pa.Array) -> pa.ListArray:
    """Return the index (`code`) and occurrence count (`uses`) of every marker in each text."""
    tokens = split_words(texts)
    terms = _extract_words_and_stems(tokens.distinct)
    marker_indices = pc.index_in(terms.distinct, markers)
    markers_by_term = pa.ListArray.from_arrays(
        sizes_to_offsets(np.asarray(marker_indices.is_valid())),
        marker_indices.drop_null(),
    )
    return _count_codes(tokens.expand(terms.expand(markers_by_term)))


def _count_codes(code_lists: pa.ListArray) -> pa.ListArray:
    """Return every distinct `code` in each list with its occurrence count (`uses`)."""
    packed_keys = np.sort(
        code_lists.value_parent_indices().to_numpy() << 32
        | code_lists.values.to_numpy()
    )
    run_starts = np.flatnonzero(np.diff(packed_keys, prepend=-1))
    unique_keys = packed_keys[run_starts]
    counts = np.diff(run_starts, append=len(packed_keys))
    code_counts = pa.StructArray.from_arrays(
        [unique_keys.astype(np.int32), counts.astype(np.int32)], ["code", "uses"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(unique_keys >> 32, minlength=len(code_lists))),
        code_counts,
    )


def _build_feature_matrix(marker_counts: pa.ListArray, num_markers: int) -> SparseRows:
    codes, counts = (field.to_numpy() for field in marker_counts.flatten().flatten())
    return SparseRows(
        marker_counts.value_parent_indices().to_numpy(),
        codes,
        1 + np.log(counts),
        (len(marker_counts), num_markers),
    )


def _as_matrix(lists: pa.ChunkedArray, num_columns: int) -> np.ndarray:
    return np.asarray(lists.combine_chunks().flatten(), float).reshape(-1, num_columns)


def _as_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
