"""PII detection using regex matching, checksum validation and context-based scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from contractlake.llm.batches import annotate, as_utf8_text

# Score boost or penalty from a context word directly adjacent to a span.
_CONTEXT_WEIGHT = 0.4
_CONTEXT_WORDS, _CONTEXT_CHARS = 5, 80
_LETTERS = regex.compile(r"\p{L}+")


def luhn(number: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    digits = _digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum (ISO 7064) of an IBAN."""
    iban = account.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(digits) % 97 == 1


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _make_digit_count_check(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= sum(map(str.isdigit, text)) <= max_digits


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_unspecified
    except ValueError:
        return False


def _is_routing_number(text: str) -> bool:
    return (
        sum(digit * weight for digit, weight in zip(_digits(text), cycle((3, 7, 1))))
        % 10
        == 0
    )


def _is_spanish_id(text: str) -> bool:
    # Official check letters, indexed by the number modulo 23.
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(text[:8]) % 23] == text[-1]


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Context words that suggest a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = _word_set(
    "build example invoice isbn order release sample serial sku tracking version"
)
_CARD_CONTEXT_WORDS = _word_set(
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = _word_set(
    "call cell fax handy mobile móvil phone tel telefon teléfono téléphone"
)
_IP_CONTEXT_WORDS = _word_set("address client host ip ipv login server")
_DIGIT_GROUPS = r"[0-9](?:[ -]?[0-9])++"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of `pattern` that passes all `checks` starts at `score`, and `context` words raise it.
    If `certain`, it is reported at any score. `clue` is an RE2 pattern that every text with a match
    holds; other texts are not searched. With `trim`, a match that fails is tried again without its
    last words, for patterns that cannot tell where a value ends.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    checks: tuple[Callable[[str], bool], ...] = ()
    context: frozenset[str] = frozenset()
    certain: bool = False
    trim: bool = False


# On a failed match, `++(*SKIP)` resumes after the consumed run. It finds the same matches as a
# plain `+`, but in linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        score=0.8,
        context=_word_set("contact correo courriel email mail write"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        clue=r"\.[0-9]+\.[0-9]",
        score=0.6,
        checks=(_is_ipv4,),
        context=_IP_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS,
        clue=r"[0-9][0-9 -]{15}",
        score=0.7,
        checks=(_make_digit_count_check(16, 19), luhn),
        context=_CARD_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.6,
        checks=(_make_digit_count_check(8, 15),),
        context=_PHONE_CONTEXT_WORDS,
        certain=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue="[A-Z]{2}[0-9]{2}",
        score=0.8,
        checks=(mod_97,),
        context=_word_set("account bank compte cuenta iban konto transfer"),
        trim=True,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        clue=":[0-9A-Fa-f]{0,4}:",
        score=0.55,
        checks=(_make_digit_count_check(3, 32), _is_ipv6),
        context=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        clue="[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        clue="[0-9]{9}",
        score=0.25,
        checks=(_is_routing_number,),
        context=_word_set("aba bank routing wire"),
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS,
        clue=r"[0-9][0-9 -]{12}",
        score=0.3,
        checks=(_make_digit_count_check(13, 15), luhn),
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "spanish_id",
        r"\b[0-9]{8}-?[A-Z]\b",
        clue="[0-9]{8}-?[A-Z]",
        score=0.55,
        checks=(_is_spanish_id,),
        context=_word_set("dni documento identidad nif"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        clue="-[0-9]{2}-[0-9]{4}",
        score=0.35,
        context=_word_set("security social ssn taxpayer"),
    ),
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    rows: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """Add `spans` with the kind, start, end and score of each match, ordered by recognizer and start.

    Offsets are in code points and end-exclusive. Matches of one kind are leftmost and non-overlapping.
    Matches from `certain` recognizers are always reported. Others must reach `min_score` and not be
    fully covered by earlier spans. With `redact`, also add `redacted`, the text with each span
    replaced by `[KIND]`; overlapping spans are merged.

    Null text is treated as empty and has no spans. Each row is scanned independently, in full and
    in linear time. Existing columns with the same names as the output columns are overwritten.
    """
    patterns = [regex.compile(recognizer.pattern) for recognizer in recognizers]
    combined_prefilter = "|".join(
        f"(?:{recognizer.clue})" for recognizer in recognizers
    )

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        candidate_indices = _find_candidate_indices(texts, combined_prefilter)
        candidate_texts = texts.take(candidate_indices)
        for recognizer, pattern in zip(recognizers, patterns):
            for row_index in candidate_indices[
                _find_candidate_indices(candidate_texts, recognizer.clue)
            ]:
                matches = list(
                    _iter_validated_spans(texts[row_index].as_py(), recognizer, pattern)
                )
                spans[row_index] += (
                    matches
                    if recognizer.certain
                    else _filter_new_spans(matches, spans[row_index], min_score)
                )
        redacted = (
            list(map(_redact_spans, texts.to_pylist(), spans)) if redact else None
        )
        return {"spans": spans, "redacted": redacted}

    schema = "spans array<struct<kind string, start long, end long, score double>>"
    return annotate(
        rows, as_utf8_text(text), scan_batch, schema + ", redacted string" * redact
    )


def _find_candidate_indices(texts: pa.Array, prefilter: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
    )


def _iter_validated_spans(
    text: str, recognizer: Recognizer, pattern: "regex.Pattern"
) -> Iterator[Span]:
    offset = 0
    while offset < len(text) and (match := pattern.search(text, offset)):
        start, value = match.start(), match[0]
        while value and not all(check(value) for check in recognizer.checks):
            value = value.rpartition(" ")[0] if recognizer.trim else ""
        offset = start + (len(value) or len(match[0]) or 1)
        if value:
            yield Span(
                recognizer.kind,
                start,
                offset,
                _score_with_context(text, start, offset, recognizer),
            )


def _score_with_context(
    text: str, start: int, end: int, recognizer: Recognizer
) -> float:
    """Adjust the base score by the nearest positive and negative context words, decaying with distance."""
    words_before = _LETTERS.findall(
        text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )[::-1]
    words_after = _LETTERS.findall(text[end : end + _CONTEXT_CHARS].lower())
    window = [
        *enumerate(words_before[:_CONTEXT_WORDS]),
        *enumerate(words_after[:_CONTEXT_WORDS]),
    ]

    def proximity(words: frozenset[str]) -> float:
        return max(
            (
                1 - distance / (2 * _CONTEXT_WORDS)
                for distance, word in window
                if word in words
            ),
            default=0,
        )

    score = recognizer.score + _CONTEXT_WEIGHT * (
        proximity(recognizer.context) - proximity(_NEGATIVE_CONTEXT_WORDS)
    )
    return round(min(1.0, max(0.0, score)), 4)


def _filter_new_spans(
    candidates: list[Span], existing_spans: list[Span], min_score: float
) -> list[Span]:
    """Return the candidates that reach `min_score` and are not fully covered by existing spans."""
    covered = np.zeros(max((span.end for span in candidates), default=0), bool)
    for span in existing_spans:
        covered[span.start : span.end] = True
    return [
        s
        for s in candidates
        if s.score >= min_score and not covered[s.start : s.end].all()
    ]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
