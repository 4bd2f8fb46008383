"""Word- and document-level language identification with a linear-chain conditional random field.

Word features are affixes, character n-grams and lexicon membership. Learned transition scores
propagate a language across ambiguous words while still allowing code-switching.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, substring

from contractlake.functions.columns import column
from contractlake.llm.batches import annotate, build_struct_lists, as_utf8_text
from contractlake.llm.crf import PackedSequences
from contractlake.llm.training import adam, sample_per_class
from contractlake.llm.words import (
    TokenizedTexts,
    code_points,
    offsets,
    split_normalized_words,
    concat_ranges,
)

UNDETERMINED = "und"

_SEPARATORS = r"[^\pL\pM]+"
_BUCKET_BITS = 16
_MAX_NGRAM_SIZE = 3
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435769)
_WORD_BATCH_SIZE = 1 << 13
_MEAN_SPAN_WORDS, _SPANS_PER_SEQUENCE = 12, 4
_RESULT_SCHEMA = """
    lang_pred string, score double, shares array<double>,
    spans array<struct<lang string, start long, end long>>
"""


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """`weights` has a row per language: hashed features first, then one feature per lexicon."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and feature indices."""
        codepoints, bounds = code_points(words)
        char_to_word = np.repeat(np.arange(len(words)), np.diff(bounds))
        index_pairs = []
        ngram_hashes = np.zeros(len(codepoints), np.uint32)
        for n in range(1, _MAX_NGRAM_SIZE + 1):
            last_chars = codepoints[n - 1 :]
            ngram_hashes = (
                ngram_hashes[: len(last_chars)] + last_chars
            ) * _HASH_MULTIPLIER
            ngram_hashes ^= ngram_hashes >> 15
            ngram_starts = np.flatnonzero(
                char_to_word[: len(last_chars)] == char_to_word[n - 1 :]
            )
            eligible_words = np.flatnonzero(np.diff(bounds) >= n)
            starts_by_type = (
                ngram_starts,
                bounds[eligible_words],
                bounds[eligible_words + 1] - n,
            )
            for feature_type, starts in enumerate(starts_by_type):
                buckets = (
                    ngram_hashes[starts] + np.uint32(feature_type)
                ) * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
                index_pairs.append((char_to_word[starts], buckets))
        for lexicon_index, lexicon in enumerate(self.lexicons):
            matches = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            index_pairs.append(
                (matches, np.full(len(matches), (1 << _BUCKET_BITS) + lexicon_index))
            )
        word_indices, feature_indices = zip(*index_pairs)
        return np.concatenate(word_indices), np.concatenate(
            feature_indices, dtype=np.intp
        )

    def scores(
        self, word_indices: np.ndarray, feature_indices: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Compute emission scores per word and language from the output of `features`."""
        return np.stack(
            [
                np.bincount(word_indices, row[feature_indices], num_words)
                for row in self.weights
            ],
            axis=1,
        )

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability of each language for every word of every text."""
        starts = range(0, len(words.vocabulary) + 1, _WORD_BATCH_SIZE)
        batches = [
            words.vocabulary[start : start + _WORD_BATCH_SIZE] for start in starts
        ]
        scores = np.concatenate(
            [self.scores(*self.features(batch), len(batch)) for batch in batches]
        )
        return PackedSequences(words.bounds).marginals(
            scores.take(words.codes, axis=0), self.transitions
        )


def fit_language_model(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    examples_per_language: int = 300,
    excerpt_chars: int = 800,
    lexicon_size: int = 300,
) -> LanguageModel:
    """Fit a model on `excerpt_chars`-long excerpts, one per text, up to `examples_per_language`.

    Only document-level labels are needed: excerpts are split into spans and shuffled into
    code-switched sequences, whose conditional likelihood is maximized. Each language's lexicon
    holds its `lexicon_size` most frequent words. Rows with no label or no letters are ignored; if
    no rows remain, the model has no languages.
    """
    input_df = df.select(column(key), column(label).cast("string"), as_utf8_text(text))
    sample_df, _ = sample_per_class(
        input_df.toDF("key", "label", "text"), examples_per_language
    )
    num_starts = greatest(length("text") - excerpt_chars, lit(0)) + 1
    excerpt_col = substring(
        "text", (col("draw") % num_starts).cast("int") + 1, excerpt_chars
    )
    examples = sorted(sample_df.select("label", "draw", excerpt_col).collect())

    words = _tokenize(pa.array([excerpt for _, _, excerpt in examples], pa.string()))
    labels = np.array([example.label for example in examples], object)
    languages = sorted(set(labels[words.sizes() > 0]))
    word_labels = np.searchsorted(np.array(languages, object), labels)[words.owners()]
    lexicons = [
        _most_frequent_words(words, word_labels == i, lexicon_size)
        for i in range(len(languages))
    ]
    model = LanguageModel(
        tuple(languages),
        tuple(lexicons),
        weights=np.zeros((len(languages), (1 << _BUCKET_BITS) + len(languages))),
        transitions=np.eye(len(languages)) * math.log(_MEAN_SPAN_WORDS),
    )
    if languages:
        permutation, bounds = _simulate_code_switching(words)
        _train(
            model,
            TokenizedTexts(words.vocabulary, words.codes[permutation], bounds),
            word_labels[permutation],
        )
    return model


def identify_languages(
    df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each text's dominant language `lang_pred`, its `score`, and per-language `spans`.

    Words are runs of letters. `shares` holds the expected fraction of words in each language, in
    model order. `score` is the largest share, with ties going to the first language. A span is an
    end-exclusive range of words with the same most likely language.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Each row is labelled independently as a single, untruncated sequence. Existing
    columns with the same names as the output columns are overwritten.
    """
    language_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> dict[str, object]:
        if not model.languages:
            defaults = {
                "lang_pred": UNDETERMINED,
                "score": 0.0,
                "shares": [],
                "spans": [],
            }
            return {name: [value] * len(texts) for name, value in defaults.items()}
        words = _tokenize(texts)
        marginals = model.marginals(words)
        text_indices = words.owners()
        word_counts = words.sizes()
        totals = np.stack(
            [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T],
            axis=1,
        )
        shares = (totals / np.maximum(word_counts, 1)[:, None]).round(6)

        labels = marginals.argmax(axis=1)
        span_offsets = np.flatnonzero(
            np.diff(text_indices * len(language_codes) + labels, prepend=-1)
        )
        starts = span_offsets - words.bounds[text_indices[span_offsets]]
        ends = starts + np.diff(span_offsets, append=len(labels))
        langs = language_codes.take(labels[span_offsets])
        return {
            "lang_pred": language_codes.take(
                np.where(
                    word_counts > 0, shares.argmax(axis=1), len(language_codes) - 1
                )
            ),
            "score": shares.max(axis=1),
            "shares": shares.tolist(),
            "spans": build_struct_lists(
                text_indices[span_offsets],
                len(texts),
                lang=langs,
                start=starts,
                end=ends,
            ),
        }

    return annotate(df, as_utf8_text(text), predict_batch, _RESULT_SCHEMA)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words. Texts without letters yield none, even if marks or symbols normalize to letters."""
    return split_normalized_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), _SEPARATORS
    )


def _most_frequent_words(
    words: TokenizedTexts, mask: np.ndarray, limit: int
) -> pa.Array:
    """Return the top `limit` words selected by `mask`, excluding rare words to avoid overfitting."""
    counts = np.bincount(words.codes[mask])
    top_codes = np.argsort(-counts, kind="stable")[:limit]
    return words.vocabulary.take(top_codes[counts[top_codes] >= 3])


def _simulate_code_switching(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle random-length spans and return the word permutation and new sequence boundaries."""
    rng = np.random.default_rng(0)
    num_words = len(words.codes)
    span_bounds = np.union1d(
        np.flatnonzero(rng.random(num_words) < 1 / _MEAN_SPAN_WORDS), words.bounds
    )
    order = rng.permutation(len(span_bounds) - 1)
    sizes = np.diff(span_bounds)[order]
    return concat_ranges(span_bounds[order], sizes), np.append(
        offsets(sizes)[:-1:_SPANS_PER_SEQUENCE], num_words
    )


def _train(
    model: LanguageModel, words: TokenizedTexts, word_labels: np.ndarray
) -> None:
    """Train in place with Adam. Gradients are expected minus observed feature and transition counts."""
    sequences = PackedSequences(words.bounds)
    vocab_size = len(words.vocabulary)
    word_indices, feature_indices = model.features(words.vocabulary)
    one_hot = np.eye(len(model.languages))[word_labels]
    observed_transitions = one_hot[sequences.follows - 1].T @ one_hot[sequences.follows]

    def compute_gradients() -> list[np.ndarray]:
        emissions = model.scores(word_indices, feature_indices, vocab_size)[words.codes]
        marginals, expected_transitions = sequences.expectations(
            emissions, model.transitions
        )
        word_grads = [
            np.bincount(words.codes, errors, vocab_size)
            for errors in (marginals - one_hot).T
        ]
        feature_grads = [
            np.bincount(feature_indices, row[word_indices], model.weights.shape[1])
            for row in word_grads
        ]
        return [
            np.stack(feature_grads) + 2 * model.weights,
            expected_transitions - observed_transitions,
        ]

    adam(compute_gradients, [model.weights, model.transitions], steps=30, rate=0.15)
