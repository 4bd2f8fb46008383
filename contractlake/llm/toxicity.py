"""Lexicon-based toxicity scoring with fuzzy term matching and context weighting.

An insult in quotation marks or in reported speech is more likely a mention than an attack, so it is
down-weighted. One that is addressed to someone is more likely an attack, so it is up-weighted.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log1p, struct

from contractlake.functions.columns import unique_column_name
from contractlake.llm.batches import annotate, build_struct_lists, as_utf8_text
from contractlake.llm.fuzzy import TermTrie
from contractlake.llm.words import TokenizedTexts, offsets, split_words, split_subtokens

# Character substitutions used in obfuscated words; an asterisk can stand for any letter.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_SEPARATORS = r"[^\pL\pM\pN@$*]+"
# Runs of three or more identical letters are collapsed to a single letter.
_REPEATED_LETTERS_PATTERN = re.compile(
    "|".join(f"{letter}{{3,}}" for letter in ascii_lowercase)
)
# Cue words for reported speech or word mentions, and for second-person address (en, de, fr, es).
_REPORTED_SPEECH_CUES = """
    said says wrote writes called calling shouted tweeted quoted quotes word words term slur insult
    sagte schrieb nannte zitiert wort begriff schimpfwort
    dit écrit traité cité mot terme insulte
    dijo escribió llamó citó palabra término insulto
""".split()
_SECOND_PERSON_CUES = """
    you your yourself yourselves
    bist dich dein deine seid
    tu toi vous
    tú usted ustedes sois
""".split()
_OPEN_QUOTE_PATTERN = r"""^[(\[]*["'“‘„‚«‹`]"""
_CLOSE_QUOTE_PATTERN = r"""["'”’“‘»›`][)\].,;:!?]*$"""
# Number of words matched per vectorized batch, with one automaton per word.
_WORD_BATCH_SIZE = 1 << 15
_METRICS_SCHEMA = """
    n_words long, evidence double,
    hits array<struct<
        place long, word string, term string, edits int, quoted boolean, weight double
    >>
"""


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to a hit's weight for each type of cue within `window` words of it.

    A quotation counts if it opens and closes within twice that distance.
    """

    window: int = 6
    quoted: float = 0.2
    reported: float = 0.5
    addressed: float = 1.5


class Calibration(NamedTuple):
    """Logistic regression coefficients that map `evidence_features` to the log-odds of toxicity."""

    intercept: float = -3.0
    amount: float = 3.0
    density: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its scoring parameters, defined manually or learned by `fit_toxicity_model`.

    `terms` maps lowercase terms and stems (`idiot*`) to weights up to 1. Each edit multiplies the
    weight by the term's `edit_trust`, falling back to `default_edit_trust`. `innocent` is an
    allowlist of words that never match.
    """

    terms: Mapping[str, float]
    innocent: frozenset[str] = frozenset()
    edit_trust: Mapping[str, float] | None = None
    default_edit_trust: float = 0.8
    context: ContextWeights = ContextWeights()
    calibration: Calibration = Calibration()


def score_toxicity(
    df: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, along with `n_words`, `hits` and `evidence`.

    `hits` lists each matching word with its position, matched term, edit distance, whether it is
    quoted, and its context-adjusted weight. `evidence` is the sum of those weights.

    Null text is treated as empty and gets the same low score as any text without hits. Each row is
    scored independently and without truncation. Existing columns with the same names as the output
    columns are overwritten.
    """
    metrics_df = annotate(
        df, as_utf8_text(text), _LexiconMatcher(model).measure, _METRICS_SCHEMA
    )
    intercept, *coefficients = model.calibration
    log_odds = sum(
        (coef * x for coef, x in zip(coefficients, evidence_features())), lit(intercept)
    )
    return metrics_df.withColumn("score", 1 / (1 + exp(-log_odds)))


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    row_col = unique_column_name(df, "row")
    packed_df = df.select(struct("*").alias(row_col), as_utf8_text(text).alias("text"))
    return (
        score_toxicity(packed_df, model)
        .filter(col("score") < threshold)
        .select(f"{row_col}.*")
    )


def evidence_features() -> list[Column]:
    """Return log-scaled total evidence and evidence per 100 words (smoothed for short texts)."""
    evidence = col("evidence")
    return [log1p(evidence), log1p(100 * evidence / (col("n_words") + 100))]


def normalize_tokens(tokens: TokenizedTexts) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercased, deobfuscated words for lexicon lookup and their source token indices."""
    words, token_indices = split_subtokens(tokens, _SEPARATORS)
    vocabulary = pc.utf8_trim(words.vocabulary, "@$*")
    is_obfuscated = pc.invert(
        pc.or_(pc.utf8_is_alpha(vocabulary), pc.utf8_is_numeric(vocabulary))
    )
    decoded = vocabulary.filter(is_obfuscated)
    for leet_char, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    vocabulary = pc.replace_with_mask(vocabulary, is_obfuscated, decoded)
    return (
        words._replace(vocabulary=_collapse_repeated_letters(vocabulary)),
        token_indices,
    )


def find_closest_terms(trie: TermTrie, words: pa.Array) -> np.ndarray:
    """Run `TermTrie.closest` in batches; return a (2, n) array of term indices and distances."""
    starts = range(0, len(words) + 1, _WORD_BATCH_SIZE)
    return np.hstack(
        [trie.closest(words[start : start + _WORD_BATCH_SIZE]) for start in starts]
    )


class _LexiconMatcher:
    """A `ToxicityModel` compiled into a trie and lookup arrays for use on executors."""

    def __init__(self, model: ToxicityModel):
        terms = sorted(model.terms, key=lambda term: (-model.terms[term], term))
        edit_trust = model.edit_trust or {}
        self.trie = TermTrie(terms)
        self.context = model.context
        self.terms = pa.array(terms, pa.string())
        self.innocent = pa.array(sorted(model.innocent), pa.string())
        self.weights = np.array([model.terms[term] for term in terms], float)
        self.trust = np.array(
            [edit_trust.get(term, model.default_edit_trust) for term in terms], float
        )

    def measure(self, texts: pa.Array) -> dict[str, object]:
        tokens = split_words(texts)
        words, token_indices = normalize_tokens(tokens)
        closest_terms, distances = find_closest_terms(self.trie, words.vocabulary)
        is_match = (closest_terms >= 0) & ~_to_numpy_mask(
            pc.is_in(words.vocabulary, self.innocent)
        )

        positions = np.flatnonzero(is_match[words.codes])
        codes = words.codes[positions]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        term_indices = closest_terms[codes]
        edits = distances[codes]
        context = self.context
        is_quoted = _in_quotes(
            tokens, token_indices[positions], text_indices, context.window
        )
        is_reported = _has_nearby_cue(
            words, _REPORTED_SPEECH_CUES, positions, text_indices, context.window
        )
        is_addressed = (
            _has_nearby_cue(
                words, _SECOND_PERSON_CUES, positions, text_indices, context.window
            )
            & ~is_quoted
        )
        weights = self.weights[term_indices] * self.trust[term_indices] ** edits
        weights *= context.quoted**is_quoted * context.reported**is_reported
        weights *= context.addressed**is_addressed
        hits = build_struct_lists(
            text_indices,
            len(texts),
            place=positions - words.bounds[text_indices],
            word=words.vocabulary.take(codes),
            term=self.terms.take(term_indices),
            edits=edits.astype(np.int32),
            quoted=is_quoted,
            weight=weights,
        )
        evidence = np.bincount(text_indices, weights, len(texts))
        return {"n_words": words.sizes(), "evidence": evidence, "hits": hits}


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    has_repeats = pc.match_substring_regex(words, _REPEATED_LETTERS_PATTERN.pattern)
    collapsed = [
        _REPEATED_LETTERS_PATTERN.sub(lambda match: match[0][0], w)
        for w in words.filter(has_repeats).to_pylist()
    ]
    return pc.replace_with_mask(words, has_repeats, pa.array(collapsed, words.type))


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _window_bounds(
    words: TokenizedTexts, positions: np.ndarray, text_indices: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the half-open range within `window` words of each position, clipped to its text."""
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]
    return [
        np.maximum(positions - window, text_starts),
        np.minimum(positions + window + 1, text_ends),
    ]


def _has_nearby_cue(
    words: TokenizedTexts,
    cues: list[str],
    positions: np.ndarray,
    text_indices: np.ndarray,
    window: int,
) -> np.ndarray:
    cue_prefix_sums = offsets(
        _to_numpy_mask(pc.is_in(words.vocabulary, pa.array(cues)))[words.codes]
    )
    start, end = _window_bounds(words, positions, text_indices, window)
    return cue_prefix_sums[end] > cue_prefix_sums[start]


def _in_quotes(
    tokens: TokenizedTexts, positions: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return whether each position is in quotes that open and close within `2 * window` tokens."""

    def find_token_positions(pattern: str) -> np.ndarray:
        is_match = _to_numpy_mask(pc.match_substring_regex(tokens.vocabulary, pattern))
        return np.flatnonzero(is_match[tokens.codes])

    open_positions = np.append(-1, find_token_positions(_OPEN_QUOTE_PATTERN))
    close_positions = np.append(
        find_token_positions(_CLOSE_QUOTE_PATTERN), len(tokens.codes)
    )
    quote_starts = open_positions[
        np.searchsorted(open_positions, positions, "right") - 1
    ]
    quote_ends = close_positions[np.searchsorted(close_positions, quote_starts)]
    start, end = _window_bounds(tokens, positions, text_indices, 2 * window)
    return (start <= quote_starts) & (positions <= quote_ends) & (quote_ends < end)
