"""URL allowlist and blocklist filtering, matching globs with a bit-parallel Shift-And automaton.

Each character of each glob is one bit in a state vector that spans as many machine words as needed.
A URL is scanned once, and each character advances all globs with a shift and two masks, so no glob
can cause backtracking.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, regexp_extract, translate

from contractlake.llm.batches import annotate, as_utf8_text
from contractlake.llm.words import code_points

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
# URL batches are sized so that their state vectors total about this many 64-bit words.
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose host and path match `glob`, e.g. `*.example.org/ads/*`.

    `*` matches any sequence of characters and `?` matches a single character. Wildcards in the host
    never match into the path. A leading `*.` also matches the bare domain.
    """

    glob: str
    verdict: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The verdict of {self.glob!r} must be {ALLOW!r} or {BLOCK!r}"
            )
        if "/" not in self.glob:
            raise ValueError(
                f"{self.glob!r} has no path; end it with /* to cover the whole host"
            )

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Create a rule for a host and its subdomains, matching every path prefixed by `path`."""
        return cls(f"*.{host}{path}*", verdict, host + path)

    @property
    def length(self) -> int:
        """The number of literal (non-wildcard) characters in the glob."""
        return sum(character not in "*?" for character in self.glob)


def extract_host(url: str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) and lowercase A-Z.

    Returns an empty string if the URL has no host.
    """
    host = regexp_extract(as_utf8_text(url), _HOST_PATH_PATTERN, 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: str) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if the URL has no `://`."""
    return regexp_extract(as_utf8_text(url), _HOST_PATH_PATTERN, 2)


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    default: str = ALLOW,
    resolve: bool = True,
) -> DataFrame:
    """Add `rule`, the name or glob of the longest rule matching each URL, and its `verdict`.

    Rules are matched against the canonical URL: the lowercased host and the path, without scheme,
    query or fragment. To prevent alternative spellings from bypassing a rule, `resolve` also strips
    user info, ports and trailing dots, decodes percent escapes, and collapses dot segments and
    duplicate slashes.

    Ties in length are broken in favor of block rules, then by rule order. If no rule matches,
    `rule` is null and the verdict is `default`. Null URLs and URLs without `://` never match. Each
    row is evaluated independently, with no limit on URL length. Existing `rule` and `verdict`
    columns are overwritten.
    """
    sorted_rules = sorted(rules, key=lambda rule: (-rule.length, rule.verdict != BLOCK))
    automaton = GlobAutomaton([rule.glob for rule in sorted_rules])
    names = pa.array(
        [*(rule.name or rule.glob for rule in sorted_rules), None], pa.string()
    )
    verdicts = pa.array([*(rule.verdict for rule in sorted_rules), default])

    def match_rules(addresses: pa.Array) -> dict[str, pa.Array]:
        if resolve:
            addresses = pa.array(map(_resolve_url, addresses.to_pylist()), pa.string())
        rule_indices = automaton.first_match(addresses)
        return {
            "rule": names.take(rule_indices),
            "verdict": verdicts.take(rule_indices),
        }

    address = concat(extract_host(url), extract_path(url))
    max_rows = max(1, _STATE_WORDS // len(automaton.start))
    return annotate(df, address, match_rules, "rule string, verdict string", max_rows)


class _GlobState(NamedTuple):
    """A glob state: the symbols that transition into it (`enter`) and loop on it (`stay`)."""

    enter: int | slice
    stay: int | slice


# Mask table rows, in order: the slash, any character not in a glob, then one per glob character.
_SLASH, _UNNAMED = 0, 1
_NOTHING = slice(0, 0)
_NO_SLASH = slice(1, None)
_ANYTHING = slice(None)


class GlobAutomaton:
    """Shift-And automaton that packs host and path globs into bitmasks of 64-bit words."""

    def __init__(self, globs: Sequence[str]):
        globs = [_anchor_glob(glob) for glob in globs]
        alphabet = sorted(set(map(ord, "".join(globs) + ".")) - {ord("/")})
        self.symbols = np.full(max(*alphabet, ord("/")) + 2, _UNNAMED, np.int32)
        self.symbols[alphabet] = np.arange(len(alphabet)) + 2
        self.symbols[ord("/")] = _SLASH

        state_chains = [list(self._steps(glob)) for glob in globs]
        self.ends = np.cumsum([len(chain) for chain in state_chains], dtype=np.int64)
        n_words = sum(map(len, state_chains)) // 64 + 1
        self.enter, self.stay = np.zeros((2, len(alphabet) + 2, n_words), np.uint64)
        self.start, self.accept = np.zeros((2, n_words), np.uint64)
        for chain, end in zip(state_chains, self.ends.tolist()):
            for position, state in enumerate(chain):
                word_index, shift = divmod(end - len(chain) + position, 64)
                bit = np.uint64(1 << shift)
                self.enter[state.enter, word_index] |= bit
                self.stay[state.stay, word_index] |= bit
                self.start[word_index] |= bit * (position == 0)
                self.accept[word_index] |= bit * (position == len(chain) - 1)
        # Treat every host as having a leading dot, so that `*.a.org` matches `a.org`.
        self.start = self._advance(self.start[None], self.symbols[[ord(".")]])[0]

    def first_match(self, addresses: pa.Array) -> np.ndarray:
        """Return the index of the first glob matching each address, or the glob count if none."""
        chars, bounds = code_points(addresses)
        symbols = self.symbols.take(chars, mode="clip")
        lengths = np.diff(bounds)
        states = np.tile(self.start, (len(addresses), 1))
        active_indices = np.arange(len(addresses))
        for position in range(lengths.max(initial=0)):
            active_indices = active_indices[lengths[active_indices] > position]
            states[active_indices] = self._advance(
                states[active_indices], symbols[bounds[active_indices] + position]
            )

        states &= self.accept
        word_index = (states != 0).argmax(axis=1)
        bits = states[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(
            bits != 0,
            np.searchsorted(self.ends, lowest_set_bit, "right"),
            len(self.ends),
        )

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        shifted = states << np.uint64(1)
        shifted[:, 1:] |= states[:, :-1] >> np.uint64(63)
        return shifted & self.enter[symbols] | states & self.stay[symbols]

    def _steps(self, glob: str) -> Iterator[_GlobState]:
        state = _GlobState(_NOTHING, _NOTHING)
        wildcard = _NO_SLASH
        for character in glob:
            if character == "*":
                state = state._replace(stay=wildcard)
                continue
            yield state
            state = _GlobState(
                wildcard if character == "?" else self.symbols[ord(character)], _NOTHING
            )
            if character == "/":
                wildcard = _ANYTHING
        yield state


def _anchor_glob(glob: str) -> str:
    host, _, path = glob.partition("/")
    host = host.encode().lower().decode()
    return f"{host}/{path}" if host.startswith("*.") else f".{host}/{path}"


def _resolve_url(address: str) -> str:
    """Normalize the host and path as a web server would."""
    if not address:
        return address
    authority, _, path = address.partition("/")
    host = (
        unquote(_PORT_PATTERN.sub("", authority.rpartition("@")[2]))
        .lower()
        .replace("/", "%2f")
    )
    raw_segments = unquote(path).split("/")
    segments = []
    for segment in raw_segments:
        if segment == "..":
            del segments[-1:]
        elif segment not in ("", "."):
            segments.append(segment)
    if raw_segments[-1] in ("", ".", ".."):
        segments.append("")
    return "/".join([host.rstrip("."), *segments])
