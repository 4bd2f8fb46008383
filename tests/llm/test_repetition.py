"""Test suffix arrays against naive sorting, and repetition metrics against n-gram counts."""

import re
from collections import Counter
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contractlake import Deliveries
from contractlake.llm.queries import repetition_quality
from contractlake.llm.repetition import (
    judge_repetition,
    find_maximal_repeats,
    build_suffix_array,
)
from contractlake.llm.words import split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_repeated_positions(words: list[str], ngram_size: int) -> set[int]:
    """Return the word positions covered by n-grams that occur more than once."""
    ngrams = list(zip(*[words[offset:] for offset in range(ngram_size)]))
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def make_unique_words(n_words: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n:04d}" for n in range(n_words))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40).map(" ".join), min_size=1, max_size=5))
def test_suffix_and_lcp_arrays_match_naive_sort_per_text(texts):
    words = split_words(pa.array(texts))
    suffix_array, lcp = build_suffix_array(words)
    for start, end in zip(words.bounds, words.bounds[1:]):
        suffixes = sorted(words.codes[pos:end].tolist() for pos in range(start, end))
        assert suffix_array[start:end].tolist() == [
            end - len(suffix) for suffix in suffixes
        ]
        assert lcp[start:end].tolist() == [
            len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
        ]


def test_returns_only_maximal_repeats():
    starts, lengths = find_maximal_repeats(
        split_words(pa.array(["a b c x a b c y b c", "a b c"]))
    )
    assert list(zip(starts, lengths)) == [(0, 3), (4, 3), (8, 2)]


def test_repetition_metrics_match_brute_force_ngram_counts():
    rng = Random(6)
    fragments = [
        "a ",
        "b ",
        "A ",
        "ñ# ",
        "<😀>\t",
        "\n",
        "\r\n",
        "x y z a b c d e f ",
        " ",
        "\xa0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    for text, row in zip(
        texts, collect_by_id(judge_repetition(make_documents(texts))), strict=True
    ):
        words = re.findall(WORD_PATTERN, text or "")
        lines = [
            line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
        ]
        covered_positions, longest = (
            find_repeated_positions(words, 8),
            row["longest_repeat"],
        )
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == len(re.findall("[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 3))
        assert (
            longest == 0 or find_repeated_positions(words, longest)
        ) and not find_repeated_positions(words, longest + 1)
        assert [
            pos for span in row["repeated_spans"] for pos in range(*span.values())
        ] == sorted(covered_positions)
        covered_chars = sum(len(words[pos]) for pos in covered_positions)
        assert row["covered_fraction"] * row["word_chars"] == pytest.approx(
            covered_chars
        )
        assert row["base_failed"] == (
            len(words) < 50 or 2 * row["n_repeat_words"] > len(words)
        )


def test_rejection_thresholds_at_boundary_values():
    def make_text_with_repeat(span_length: int, gap_length: int) -> str:
        return f"{make_unique_words(span_length, 'r')} {make_unique_words(gap_length)} {make_unique_words(span_length, 'r')}"

    phrases = " ".join(f"a b c {make_unique_words(3, f'u{n}')}" for n in range(10))
    cases = {
        make_unique_words(49): (True, False),
        make_unique_words(50): (False, True),
        phrases: (False, True),
        phrases.rpartition(" ")[0]: (True, False),
        make_text_with_repeat(20, 60): (False, True),
        make_text_with_repeat(20, 59): (False, False),
        make_text_with_repeat(200, 2000): (False, True),
        make_text_with_repeat(201, 2000): (False, False),
    }
    rows = collect_by_id(judge_repetition(make_documents(cases)))
    assert [(row["base_failed"], row["kept"]) for row in rows] == list(cases.values())


def test_detects_long_and_distant_repeats():
    texts = [
        "x " * 200_000,
        f"{make_unique_words(9, 'r')} {make_unique_words(200_000)} {make_unique_words(9, 'r')}",
    ]
    assert collect_by_id(judge_repetition(make_documents(texts)), "longest_repeat") == [
        199_999,
        9,
    ]


def test_keeps_high_quality_documents_meeting_min_word_count(spark, folders):
    labels_df = Deliveries(spark, folders["medium"]).table("labels")
    scored_df = repetition_quality(spark, folders["medium"]).join(labels_df, "doc_id")
    assert set(
        collect_by_id(scored_df.filter("quality = 1 AND n_words >= 50"), "kept")
    ) == {True}
    assert False in collect_by_id(
        scored_df.filter("quality = 0 AND n_words >= 50"), "kept"
    )
