"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a term trie.

An automaton's state holds one bit vector per edit distance. Bit i is set if the first i letters of
the word are within that distance of the current trie path. The trie is traversed once per batch of
words, and each branch is explored only for the words whose automaton is still active.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from contractlake.llm.words import code_points

# A state has 64 bits: one for the empty prefix, one per letter, and room for insertions.
MAX_TERM_LETTERS = 60
_ONE = np.uint64(1)


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class _Node:
    """A trie node, where `term` or `stem` is the index of the entry that ends here.

    `edits` is the maximum edit distance allowed by any entry in this subtree.
    """

    children: dict[int, "_Node"] = field(default_factory=dict)
    edits: int = 0
    term: int | None = None
    stem: int | None = None


class TermTrie:
    """A trie of fuzzy-matched terms and of stems, such as `idiot*`, that match by exact prefix.

    An edit is an insertion, deletion, substitution or transposition of two adjacent letters.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        alphabet = sorted({ord(letter) for term in terms for letter in term})
        self.symbols = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self.symbols[alphabet] = np.arange(len(alphabet)) + 1
        self.root = _Node()
        for term_idx, term in enumerate(terms):
            self._add(term_idx, term)

    def closest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if there is no match) and edit distance.

        Ties are broken by the lowest term index.
        """
        masks, accept_masks = self._letter_masks(words)
        best_terms = np.full(len(words), -1)
        best_distances = np.full(len(words), self.root.edits + 1)

        def update_best(word_indices: np.ndarray, term_idx: int, edits: int) -> None:
            distances = best_distances[word_indices]
            improved = word_indices[
                (edits < distances)
                | (edits == distances) & (term_idx < best_terms[word_indices])
            ]
            best_terms[improved], best_distances[improved] = term_idx, edits

        initial_state = (
            np.uint64(2) << np.arange(self.root.edits + 1, dtype=np.uint64)
        ) - _ONE
        states = np.repeat(initial_state[:, None], len(words), axis=1)
        stack = [(self.root, np.arange(len(words)), states, np.zeros_like(states[1:]))]
        while stack:
            node, active, states, swaps = stack.pop()
            if node.stem is not None:
                update_best(active[states[0] != 0], node.stem, 0)
            if node.term is not None:
                for edits in range(max_edit_distance(self.terms[node.term]) + 1):
                    update_best(
                        active[states[edits] & accept_masks[active] != 0],
                        node.term,
                        edits,
                    )
            for symbol, child in node.children.items():
                levels = child.edits + 1
                next_states, next_swaps = _advance_states(
                    states[:levels], swaps[: levels - 1], masks[symbol][active]
                )
                if (still_active := np.flatnonzero(next_states[-1] != 0)).size:
                    next_states = next_states.take(still_active, axis=1)
                    next_swaps = next_swaps.take(still_active, axis=1)
                    stack.append((child, active[still_active], next_states, next_swaps))
        return best_terms, best_distances

    def _add(self, term_idx: int, term: str) -> None:
        literal = term.removesuffix("*")
        if not 0 < len(literal) <= MAX_TERM_LETTERS:
            raise ValueError(
                f"A term must have 1 to {MAX_TERM_LETTERS} letters, unlike {term!r}"
            )
        path = [self.root]
        for letter in literal:
            path.append(
                path[-1].children.setdefault(int(self.symbols[ord(letter)]), _Node())
            )
        if literal != term:
            path[-1].stem = term_idx
            return
        path[-1].term = term_idx
        for node in path:
            node.edits = max(node.edits, max_edit_distance(term))

    def _letter_masks(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return position bitmasks per symbol and word, and each word's accepting-state bit."""
        # Truncation is safe: longer prefixes exceed the allowed edit distance of every term.
        points, bounds = code_points(pc.utf8_slice_codeunits(words, 0, 63))
        symbols = self.symbols.take(points, mode="clip")
        lengths = np.diff(bounds)
        masks = np.zeros((self.symbols.max() + 1, len(words)), np.uint64)
        active = np.arange(len(words))
        for position in range(lengths.max(initial=0)):
            active = active[lengths[active] > position]
            masks[symbols[bounds[active] + position], active] |= np.uint64(
                2 << position
            )
        return masks, _ONE << lengths.astype(np.uint64)


def _advance_states(
    states: np.ndarray, swaps: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next states and pending transpositions, given a letter's position `mask`."""
    shifted = states << _ONE
    next_states = shifted & mask
    for edits in range(len(states) - 1):
        swapped = swaps[edits] & (mask << _ONE)
        next_states[edits + 1] |= (
            states[edits] | shifted[edits] | (next_states[edits] << _ONE) | swapped
        )
    return next_states, (shifted[:-1] << _ONE) & mask
