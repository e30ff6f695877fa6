"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from tagflow.llm.corpus import doc_id, require_positive, text_or_empty

NUM_FOLDS = 5


def text_key() -> Column:
    """Return the text hash used to assign folds, so duplicates of a held-out text never leak into training."""
    return xxhash64(text_or_empty()).alias("text_key")


def sample_labelled_rows(
    df: DataFrame, labels_df: DataFrame, label_cols: Sequence[str], max_labelled: int
) -> DataFrame:
    """Sample up to `max_labelled` rows, deduplicated by `doc_id` and by `text_key`, adding `targets` and `fold`.

    `targets` holds a 0 or 1 for each column in `label_cols`. Label rows with a null in any of those columns, or
    with no matching document, are ignored. Duplicate labels are resolved by majority vote, with ties going to 1.
    Sampling uses a hash of the id, so it does not depend on how the tables are partitioned.
    """
    require_positive(max_labelled=max_labelled)
    majority_votes = [
        (avg((col(name).cast("int") > 0).cast("int")) >= 0.5).cast("int")
        for name in label_cols
    ]
    sampled_labels_df = (
        labels_df.dropna(subset=list(label_cols))
        .groupBy(doc_id())
        .agg(array(*majority_votes).alias("targets"))
        .join(df.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    sample_df = df.join(broadcast(sampled_labels_df), "doc_id")
    for dedup_key, order_col in [("doc_id", "text_key"), ("text_key", "doc_id")]:
        sample_df = (
            sample_df.groupBy(dedup_key)
            .agg(min_by(struct("*"), order_col).alias("row"))
            .select("row.*")
        )
    return sample_df.withColumn("fold", pmod("text_key", lit(NUM_FOLDS)))
