"""Batched forward-backward inference for a linear-chain conditional random field.

Long sequences are split into chunks that are processed together. Messages are then propagated
across chunk boundaries until convergence, so the result matches that of the full sequence.
The influence of earlier states decays quickly, so these corrections take few steps.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from contractlake.llm.words import offsets

# Relative changes in a message below this tolerance are treated as rounding error.
_CONVERGENCE_TOLERANCE = 1e-12

RowIndexer = slice | np.ndarray
Link = tuple[RowIndexer, RowIndexer]


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is one array slice.

    `chunk_size` limits the number of time steps and does not affect the result.
    """

    def __init__(self, bounds: np.ndarray, chunk_size: int = 512):
        positions = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        steps = positions % chunk_size
        chunk_starts = np.flatnonzero(steps == 0)
        chunk_lengths = np.diff(chunk_starts, append=len(steps))
        chunk_ranks = np.argsort(np.argsort(-chunk_lengths, kind="stable"))
        step_offsets = offsets(np.bincount(steps))
        self.rows = step_offsets[steps] + np.repeat(chunk_ranks, chunk_lengths)
        self.follows = np.flatnonzero(positions)
        self.places = np.empty_like(self.rows)
        self.places[self.rows] = np.arange(len(self.rows))
        # Pair each time step's rows with the same chunks' rows at the previous step.
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
            )
        ]
        continuation_starts = chunk_starts[positions[chunk_starts] > 0]
        self.cuts = (self.rows[continuation_starts - 1], self.rows[continuation_starts])

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return per-position label probabilities, given emission and transition scores."""
        return self._passes(emissions, transitions)[0]

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the marginals and the expected transition counts."""
        marginals, forward = self._passes(emissions, transitions)
        factors = np.exp(transitions - transitions.max())
        prev_forward = forward[self.rows[self.follows - 1]]
        return [
            marginals,
            factors
            * (prev_forward.T @ (marginals[self.follows] / (prev_forward @ factors))),
        ]

    def _passes(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> list[np.ndarray]:
        """Run the forward and backward passes, normalizing at every step to prevent underflow."""
        factors = np.exp(transitions - transitions.max())
        ones = np.ones_like(factors)
        potentials = np.asarray(emissions, float).take(self.places, axis=0)
        potentials -= np.asfortranarray(potentials).max(axis=1, keepdims=True)
        np.exp(potentials, out=potentials)
        forward, backward = potentials.copy(), np.ones_like(potentials)

        def normalize(weights: np.ndarray) -> np.ndarray:
            return np.divide(weights, weights @ ones, out=weights)

        def forward_step(previous: RowIndexer, current: RowIndexer) -> np.ndarray:
            return normalize((forward[previous] @ factors) * potentials[current])

        def backward_step(current: RowIndexer, _: RowIndexer) -> np.ndarray:
            return normalize((backward[current] * potentials[current]) @ factors.T)

        _propagate_messages(forward, forward_step, self.links, self.cuts)
        _propagate_messages(
            backward,
            backward_step,
            [link[::-1] for link in self.links[::-1]],
            self.cuts[::-1],
        )
        backward *= forward
        return [normalize(backward).take(self.rows, axis=0), forward]


def _propagate_messages(
    messages: np.ndarray,
    message_fn: Callable[[RowIndexer, RowIndexer], np.ndarray],
    links: Sequence[Link],
    chunk_boundaries: Link,
) -> None:
    """Propagate messages within each chunk, then across chunk boundaries until convergence."""

    def update_messages(source: RowIndexer, target: RowIndexer) -> bool:
        updated = message_fn(source, target)
        changed = np.abs(updated - messages[target]) > _CONVERGENCE_TOLERANCE * updated
        messages[target] = updated
        return changed.any()

    for source, target in links:
        messages[target] = message_fn(source, target)
    while update_messages(*chunk_boundaries):
        for link in links:
            if not update_messages(*link):
                break
