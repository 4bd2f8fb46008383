"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pytest

from contractlake.llm.pii import find_personal_data, luhn, mod_97
from contractlake.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents

CARD = "4111 1111 1111 1111"
SHORT_CARD = "378282246310005"
IBAN = "BE68 5390 0754 7034"


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def passes_luhn(text: str) -> bool:
    doubled = "".join(
        str(d * (1 + n % 2)) for n, d in enumerate(reversed(extract_digits(text)))
    )
    return sum(extract_digits(doubled)) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def collect_pii_matches(*texts: str) -> list[list[tuple]]:
    spans = collect_by_id(find_personal_data(make_documents(texts)), "spans")
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]


def test_high_confidence_pii_types_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"ab_@@@..--++ ()😀٣\n",
        "1",
        "25",
        "256",
        "007",
        "1.2",
        "3.4.5",
        CARD,
        "x@y.z",
        "+1 55",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "@a.b@c.d",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"1 {CARD}",
    ]
    make_documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(personal_data(spark, str(tmp_path)))
    for text, row in zip(texts, rows, strict=True):
        expected_spans = []
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items():
            matches = [
                match
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            assert row[f"n_{kind}"] == len(matches), text
            expected_spans += [
                f"{kind}:{match.start()}:{match.end()}" for match in matches
            ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(expected_spans))
    assert all(
        sum(row[f"n_{kind}"] for row in rows) > 30 for kind in REFERENCE_DETECTORS
    )


@pytest.mark.parametrize(
    ("check", "valid"), [(luhn, CARD), (luhn, SHORT_CARD), (mod_97, IBAN)]
)
def test_checksum_detects_single_digit_errors(check, valid):
    digit_positions = [
        pos for pos, character in enumerate(valid) if character.isdigit()
    ]
    variants = {
        f"{valid[:pos]}{digit}{valid[pos + 1 :]}"
        for pos in digit_positions
        for digit in range(10)
    }
    assert set(filter(check, variants)) == {valid}


def test_validates_iban_spanish_id_and_ipv6_candidates():
    assert collect_pii_matches(
        f"pay {IBAN} SOON",
        f"pay {IBAN[:-1]}5 soon",
        "holder 12345678Z, not 12345678A",
        "from 2001:db8::8a2e:370 at 12:30:45, see std::bad",
    ) == [
        [("iban", IBAN)],
        [],
        [("spanish_id", "12345678Z")],
        [("ipv6", "2001:db8::8a2e:370")],
    ]


def test_ambiguous_pii_types_require_supporting_context():
    assert collect_pii_matches(
        f"my Amex is {SHORT_CARD}",
        f"we counted {SHORT_CARD} cells",
        f"card order {SHORT_CARD}",
        "SSN: 123-45-6789",
        "part 123-45-6789",
        "routing 011000015, routing 011000016",
        "call (202) 555-0143",
        "call +1 (202) 555-0143",
    ) == [
        [("short_card", SHORT_CARD)],
        [],
        [],
        [("ssn", "123-45-6789")],
        [],
        [("routing_number", "011000015")],
        [("local_phone", "(202) 555-0143")],
        [("phone", "+1 (202) 555-0143")],
    ]


def test_context_is_weighted_by_distance_and_never_drops_high_confidence_types():
    texts = ["server 1.2.3.4", "server is now at 1.2.3.4", "1.2.3.4", "version 1.2.3.4"]
    spans = collect_by_id(find_personal_data(make_documents(texts)), "spans")
    assert [span["score"] for [span] in spans] == [1.0, 0.88, 0.6, 0.2]


def test_redaction_merges_overlapping_spans():
    texts = [f"😀 ann@10.0.0.1 paid with {CARD}.", None]
    redacted = collect_by_id(
        find_personal_data(make_documents(texts), redact=True), "redacted"
    )
    assert redacted == ["😀 [EMAIL] paid with [CARD].", ""]


def test_long_non_matching_runs_are_scanned_in_linear_time():
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "a@" * 250_000,
    ]
    texts = [f"{run}; x@y.z {'0' * 5000}1.2.3.4" for run in runs]
    assert [
        [kind for kind, _ in matches] for matches in collect_pii_matches(*texts)
    ] == [["email", "ip"]] * 5
