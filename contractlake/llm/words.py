"""Tokenize texts into dictionary-encoded arrays, so expensive work runs once per distinct word."""

from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(offsets(values)[self.bounds])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalization."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_normalized_words(
    texts: pa.Array, separator_pattern: str = r"[^\pL\pM\pN]+"
) -> TokenizedTexts:
    """Tokenize into case-folded words, by default runs of letters and digits."""
    return split_subtokens(split_words(texts), separator_pattern)[0]


def split_subtokens(
    tokens: TokenizedTexts, separator_pattern: str
) -> tuple[TokenizedTexts, np.ndarray]:
    """Case-fold and split tokens on an RE2 pattern; return subtokens and parent token indices."""
    subtokens = _dictionary_encode(
        pc.split_pattern_regex(fold_case(tokens.vocabulary), separator_pattern)
    )
    counts = subtokens.sizes()[tokens.codes]
    bounds = offsets(counts)
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    indices = (
        np.arange(len(parent_indices))
        + (subtokens.bounds[tokens.codes] - bounds[:-1])[parent_indices]
    )
    return (
        TokenizedTexts(
            subtokens.vocabulary, subtokens.codes[indices], bounds[tokens.bounds]
        ),
        parent_indices,
    )


def shingle_hashes(words: TokenizedTexts, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of every shingle of `shingle_size` words, ignoring text boundaries."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    hashes = np.zeros(max(0, len(word_hashes) - shingle_size + 1), np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes + word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def fold_case(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization and case folding to unify case, ligatures and accent encodings."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    non_ascii_words = words.filter(is_non_ascii).to_numpy(zero_copy_only=False)
    folded = pa.array(
        [normalize("NFKC", word).casefold() for word in non_ascii_words], words.type
    )
    return pc.replace_with_mask(pc.ascii_lower(words), is_non_ascii, folded)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and each string's offsets into them."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, offsets(pc.utf8_length(strings).to_numpy())


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`, starting at zero and ending with the total."""
    prefix_sums = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=prefix_sums[1:])
    return prefix_sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each pair of start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def _dictionary_encode(word_lists: pa.ListArray) -> TokenizedTexts:
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets(is_non_empty)[bounds]
    )
