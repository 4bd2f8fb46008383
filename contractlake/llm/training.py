"""Shared training utilities for the small classifiers: stratified sampling and an Adam optimizer."""

from collections import defaultdict
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from contractlake.functions.columns import column
from contractlake.llm.batches import as_utf8_text

_MAX_CLASSES = 1000


def sample_per_class(
    labelled_df: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict]:
    """Return up to `max_per_class` rows per non-null `label`, and each label's total row count.

    Rows are sampled by the hash of `key`, added as `draw`, so the sample does not depend on
    partitioning or row order. Duplicate keys are sampled at most once per label.
    """
    labelled_df = labelled_df.filter(col("label").isNotNull())
    class_counts = dict(
        sorted(labelled_df.groupBy("label").count().take(_MAX_CLASSES + 1))
    )
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(
            f"The labels have more than {_MAX_CLASSES} values, so they are no classes"
        )
    hashed_df = labelled_df.withColumn("draw", shiftrightunsigned(xxhash64("key"), 1))

    def sample_by_threshold(thresholds: dict) -> DataFrame:
        threshold_exprs = [
            when(col("label") == label, threshold)
            for label, threshold in thresholds.items()
        ]
        filtered_df = hashed_df.filter(
            col("draw") <= coalesce(*threshold_exprs, lit(-1))
        )
        return filtered_df.dropDuplicates(["label", "draw"])

    # Collect the lowest hashes, about twice as many as needed, to find each class's exact cutoff.
    initial_thresholds = {
        label: 2.0**63 * (2 * max_per_class + 50) / count
        for label, count in class_counts.items()
    }
    hashes_by_label = defaultdict(list)
    for label, key_hash in (
        sample_by_threshold(initial_thresholds).select("label", "draw").collect()
    ):
        hashes_by_label[label].append(key_hash)
    return (
        sample_by_threshold(
            {
                label: sorted(hashes)[:max_per_class][-1]
                for label, hashes in hashes_by_label.items()
            }
        ),
        class_counts,
    )


def sample_labelled_texts(
    df: DataFrame,
    labels_df: DataFrame,
    key: str,
    text: str,
    label: str,
    max_per_class: int,
) -> tuple[DataFrame, dict]:
    """Sample `labels_df` with `sample_per_class` and join each key to its `text` in `df`."""
    labelled_df = labels_df.select(
        column(key).alias("key"), column(label).alias("label")
    )
    sample_df, class_counts = sample_per_class(labelled_df, max_per_class)
    texts_df = df.select(column(key).alias("key"), as_utf8_text(text).alias("text"))
    joined_df = texts_df.join(broadcast(sample_df), "key")
    return (
        joined_df.groupBy("draw", "label").agg(F.min("text").alias("text")),
        class_counts,
    )


def adam(
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    parameters: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.8**step)
        )
        for parameter, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-2)
