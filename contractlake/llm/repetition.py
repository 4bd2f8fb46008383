"""Repetition-based text quality rules, computed with a word-level suffix array.

Suffixes that share a prefix are adjacent in the array and form an interval in which the longest
common prefix (LCP) never falls below that prefix's length. The deepest interval containing a
suffix therefore gives the longest repeat that starts there, regardless of length or distance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from contractlake.llm.batches import annotate, build_struct_lists, as_utf8_text
from contractlake.llm.words import TokenizedTexts, split_words

_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, covered_fraction double, repeated_spans array<struct<start long, end long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition rules. All lengths are in words.

    The base rules require at least `min_words`, with at most `max_phrase_percent` of them in
    repeats of `phrase_words` or more. Repeats of `passage_words` or more rarely occur by chance:
    they may cover at most `max_covered_fraction` of the characters, and none may be longer than
    `max_repeat_words`.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def judge_repetition(
    rows: DataFrame, text: str = "text", limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics and the `base_failed` and `kept` flags to each row.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that
    occurs at least twice in the text; all occurrences count, including overlapping ones.

    - `n_words`, `word_chars`: the number of words and of code points in those words.
    - `n_symbols`: the number of `#*$%&|<>` characters.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in repeated phrases.
    - `longest_repeat`: the length of the longest repeat, in words.
    - `repeated_spans`: the union of the repeated passages, as half-open word ranges.
    - `covered_fraction`: the fraction of `word_chars` inside those spans.

    Null text is treated as empty: its metrics are zero, so it fails the minimum word count. Each
    row is processed independently and without truncation. Existing columns with the same names as
    the output columns are overwritten.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_phrase_percent * n_words
    )
    passes_rules = (
        ~base_failed
        & (col("covered_fraction") <= limits.max_covered_fraction)
        & (col("longest_repeat") <= limits.max_repeat_words)
    )
    metrics_df = annotate(
        rows,
        as_utf8_text(text),
        lambda texts: _compute_metrics(texts, limits),
        _METRICS_SCHEMA,
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def build_suffix_array(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-text suffix arrays and each suffix's LCP with its predecessor.

    Uses prefix doubling: each round ranks suffixes by twice as many words as the previous one and
    sorts only those still tied. The saved ranks then give each LCP bit by bit, highest bit first.
    """
    n_words = len(words.codes)
    text_ends = np.repeat(words.bounds[1:], words.sizes())

    def rank_at_offset(
        ranks: np.ndarray, suffixes: np.ndarray, offset: np.ndarray | int
    ) -> np.ndarray:
        positions = suffixes + offset
        return np.where(
            positions < text_ends[suffixes], ranks.take(positions, mode="clip"), -1
        )

    suffix_array = np.arange(n_words)
    tied = np.arange(n_words)
    rank = np.repeat(words.bounds[:-1], words.sizes()).astype(np.int32)
    prefix_len, rounds = 0, []
    while tied.size:
        suffixes = suffix_array[tied]
        secondary_key = (
            rank_at_offset(rank, suffixes, prefix_len) if prefix_len else words.codes
        )
        keys = rank[suffixes].astype(np.int64) * (n_words + 1) + secondary_key
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        same_as_prev = np.diff(keys[sort_order], prepend=-2) == 0
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(same_as_prev, 0, tied))
        prefix_len = 2 * prefix_len or 1
        rounds.append((prefix_len, rank, tied[same_as_prev].astype(np.int32)))
        tied = tied[same_as_prev | np.append(same_as_prev[1:], False)]

    lcp = np.zeros(n_words, np.int64)
    for prefix_len, rank, indices in reversed(rounds):
        matched_len = lcp[indices]
        is_equal = rank_at_offset(
            rank, suffix_array[indices], matched_len
        ) == rank_at_offset(rank, suffix_array[indices - 1], matched_len)
        lcp[indices[is_equal]] += prefix_len
    return suffix_array, lcp


def find_maximal_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer repeat."""
    suffix_array, lcp = build_suffix_array(words)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    # Skip repeats that are only a suffix of a longer repeat starting at the previous word.
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _compute_metrics(texts: pa.Array, limits: RepetitionLimits) -> dict[str, object]:
    words = split_words(texts)
    text_indices = words.owners()
    starts, lengths = find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)

    def build_coverage_mask(min_length: int) -> np.ndarray:
        repeat_ends = np.zeros(len(text_indices), np.int64)
        repeat_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(text_indices))

    is_covered = build_coverage_mask(limits.passage_words)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    word_chars = words.totals(word_lengths)
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.sizes(),
        "word_chars": word_chars,
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, encoded_texts)),
        "n_repeat_words": words.totals(build_coverage_mask(limits.phrase_words)),
        "longest_repeat": longest_repeat,
        "covered_fraction": words.totals(word_lengths * is_covered)
        / np.maximum(word_chars, 1),
        "repeated_spans": _positions_to_ranges(
            np.flatnonzero(is_covered), text_indices, words.bounds
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _positions_to_ranges(
    positions: np.ndarray, text_indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Merge sorted word positions into contiguous ranges, relative to the start of each text."""
    # Adding the text index prevents a run from crossing a text boundary.
    run_starts = np.flatnonzero(
        np.diff(positions + text_indices[positions], prepend=-2) > 1
    )
    run_text_indices = text_indices[positions[run_starts]]
    starts = positions[run_starts] - bounds[run_text_indices]
    run_lengths = np.diff(run_starts, append=len(positions))
    return build_struct_lists(
        run_text_indices, len(bounds) - 1, start=starts, end=starts + run_lengths
    )
