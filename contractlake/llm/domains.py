"""A classifier that predicts domain posteriors for each text, trained on a table of labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from contractlake.functions.columns import column
from contractlake.llm.batches import annotate, as_utf8_text
from contractlake.llm.training import adam, sample_labelled_texts

_BUCKET_BITS = 11
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435769)
_TEXT_BATCH_SIZE = 2000


@dataclass(frozen=True, eq=False)
class DomainModel:
    """Multinomial logistic regression on hashed byte trigrams, with a weight column per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_domain_model(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "domain",
    examples_per_domain: int = 500,
) -> DomainModel:
    """Train a classifier on at most `examples_per_domain` texts for each domain in `labels`.

    Examples are reweighted to match the full label distribution, so that posteriors can be summed
    to expected totals. Null labels and labels with no matching row are ignored; if none remain,
    the model has no domains.
    """
    string_labels = labels.withColumn(label, column(label).cast("string"))
    sample_df, label_counts = sample_labelled_texts(
        df, string_labels, key, text, label, examples_per_domain
    )

    def serialize_features(texts: pa.Array) -> dict[str, list]:
        return {
            "features": [
                row.tobytes() for row in _extract_features(texts)[0].astype(np.float16)
            ]
        }

    features_df = annotate(
        sample_df, col("text"), serialize_features, "features binary", _TEXT_BATCH_SIZE
    )
    examples = sorted(features_df.select("label", "draw", "features").collect())
    domains, class_indices, sample_counts = np.unique(
        [example.label for example in examples], return_inverse=True, return_counts=True
    )
    features = np.frombuffer(
        b"".join(example.features for example in examples), np.float16
    )
    features = features.reshape(-1, 1 << _BUCKET_BITS).astype(np.float32)
    weights = np.zeros((features.shape[1], len(domains)), np.float32)
    model = DomainModel(
        tuple(domains.tolist()), weights, np.zeros(len(domains), np.float32)
    )
    if not examples:
        return model
    sample_weights = (
        np.array([label_counts[domain] for domain in model.domains]) / sample_counts
    )[class_indices, None]
    sample_weights = (sample_weights / sample_weights.mean()).astype(np.float32)
    one_hot_labels = np.eye(len(domains), dtype=np.float32)[class_indices]

    def compute_gradients() -> list[np.ndarray]:
        errors = (model.posteriors(features) - one_hot_labels) * sample_weights
        return [(errors.T @ features).T + 0.01 * weights, errors.sum(axis=0)]

    adam(compute_gradients, [weights, model.intercepts], steps=120, rate=0.2)
    return model


def with_domain_posteriors(
    df: DataFrame, model: DomainModel, text: str = "text"
) -> DataFrame:
    """Add `posteriors`, in the order of the model's domains, and the token count `tokens`.

    Tokens are delimited by ASCII whitespace. Null text is treated as empty: it has no tokens, and
    its posteriors depend only on the intercepts. Existing columns with these names are overwritten.
    """

    def classify(texts: pa.Array) -> dict[str, object]:
        features, token_counts = _extract_features(texts)
        return {
            "posteriors": model.posteriors(features).tolist(),
            "tokens": token_counts,
        }

    schema = "posteriors array<double>, tokens long"
    return annotate(df, as_utf8_text(text), classify, schema, _TEXT_BATCH_SIZE)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-root-scaled hashed trigram frequencies and token count."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_binary())]
    ).buffers()
    data = np.frombuffer(data_buffer, np.uint8)
    data_u32 = data.astype(np.uint32)
    buckets = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
    is_token_byte = (data != 32) & ((data < 9) | (data > 13))
    features = np.empty((len(texts), 1 << _BUCKET_BITS))
    token_counts = np.empty(len(texts), np.int64)
    for row, (start, end) in enumerate(
        pairwise(np.frombuffer(offsets_buffer, np.int64, len(texts) + 1))
    ):
        features[row] = np.bincount(
            buckets[start : max(start, end - 2)], None, features.shape[1]
        )
        token_mask = is_token_byte[start:end]
        token_counts[row] = np.count_nonzero(
            token_mask[1:] > token_mask[:-1]
        ) + np.count_nonzero(token_mask[:1])
    return (
        np.sqrt(features / np.maximum(features.sum(axis=1, keepdims=True), 1)),
        token_counts,
    )
