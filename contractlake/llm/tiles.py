"""Exact Hamming distance search over 64-bit fingerprints, using pairwise tile comparison.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their
Hamming distance, and the same holds for each of their sixteen nibbles. A tile holds fingerprints
with equal popcounts in the leading nibbles, and a tile pair is pruned if the popcount differences
sum to more than the radius. Spark generates the remaining pairs. Each task recursively splits its
pair on the subsequent nibbles, pruning in the same way, and compares the leaf tiles with XOR. No
match is missed, and the work per fingerprint grows only with the split depth.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from contractlake.llm.batches import limit_arrow_batch_size
from contractlake.llm.words import offsets, concat_ranges
from contractlake.operators.skew import LOAD_COLUMN, join_salted
from contractlake.sources.scratch import materialize

TILE_SIZE = 1 << 20

_NIBBLES, _COUNTS = 16, np.arange(5)
_POPCOUNT_DIFFS = np.abs(_COUNTS[:, None] - _COUNTS)
# Probability that two random nibbles have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 70 / 256
# Up to this many comparisons, brute force is cheaper than splitting the tiles again.
_SMALL_TILE_THRESHOLD = 256
# Tile pairs and comparisons per NumPy call, sized to keep the arrays in the CPU cache.
_PAIRS_AT_ONCE = 1 << 12
_COMPARISONS_AT_ONCE = 1 << 15


def link_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connected components as all pairs within `radius`.

    `tile_size` limits the data held per task and does not affect connectivity.
    """
    n_fingerprints = distinct_df.count()
    spark = distinct_df.sparkSession
    grid = CountGrid.fitting(n_fingerprints, tile_size, radius)
    with_cell_df = distinct_df.withColumn("cell", grid.cell(col("fingerprint")))
    cell_sizes_df = materialize(
        with_cell_df.groupBy("cell").agg(count("*").alias(LOAD_COLUMN))
    )
    cells_df = cell_sizes_df.withColumn("parts", ceil(col(LOAD_COLUMN) / tile_size))
    tiles_df = materialize(
        join_salted(with_cell_df, cells_df, ["cell"], per_task=tile_size)
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("parts")).alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )
    other_tiles_df = tiles_df.toDF("other_cell", "other_part", "other_tile")
    tile_pairs_df = (
        tiles_df.select(
            "cell", "part", explode(lit(np.array(grid.steps()))).alias("step")
        )
        .withColumn("other_cell", col("cell") + col("step"))
        .join(other_tiles_df.drop("other_tile"), "other_cell")
        .filter("step > 0 OR part <= other_part")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, other_tile in zip(*batch.columns):
                high, low = spanning_links(
                    tile.values.to_numpy(), other_tile.values.to_numpy(), radius
                )
                if len(high):
                    yield pa.record_batch({"high": high, "low": low})

    limit_arrow_batch_size(spark)
    # Set the partition count explicitly: this stage costs far more than its input size suggests.
    n_partitions = max(
        4 * n_fingerprints // tile_size, spark.sparkContext.defaultParallelism
    )
    return (
        tile_pairs_df.join(tiles_df, ["cell", "part"])
        .repartition(n_partitions, "other_cell", "other_part")
        .join(other_tiles_df, ["other_cell", "other_part"])
        .select("tile", "other_tile")
        .mapInArrow(compare_tiles, "high long, low long")
    )


class CountGrid:
    """Grid that groups fingerprints into cells by the popcounts of their leading nibbles.

    Each popcount is one digit of the cell ID.
    """

    def __init__(self, nibbles: int, radius: int):
        self.nibbles, self.radius = nibbles, radius
        # Large enough that adding an offset never carries over into another valid cell ID.
        self.base = 2 * len(_COUNTS) - 1

    @classmethod
    def fitting(cls, fingerprints: int, tile_size: int, radius: int) -> "CountGrid":
        """Return the coarsest grid in which a fingerprint's cell is expected to fit in one tile."""
        required_nibbles = math.ceil(
            math.log(tile_size / max(fingerprints, 1), _EQUAL_POPCOUNT_PROBABILITY)
        )
        return cls(min(max(required_nibbles, 2), _NIBBLES), radius)

    def cell(self, fingerprint: Column) -> Column:
        cell_id = lit(0).cast("long")
        for nibble in range(self.nibbles):
            bits = shiftrightunsigned(fingerprint, _nibble_shift(nibble)).bitwiseAND(15)
            cell_id = cell_id * self.base + bit_count(bits)
        return cell_id

    def steps(self) -> list[int]:
        """Return the ID offsets from a cell to itself and to each higher cell within the radius."""
        candidates = [(0, self.radius)]
        for _ in range(self.nibbles):
            candidates = [
                (offset * self.base + delta, remaining_radius - abs(delta))
                for offset, remaining_radius in candidates
                for delta in range(-4, 5)
                if abs(delta) <= remaining_radius
            ]
        return [offset for offset, _ in candidates if offset >= 0]


def spanning_links(
    tile: np.ndarray, other_tile: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Compare two tiles and link each fingerprint to the lowest one in its connected component.

    Returns at most one edge per fingerprint, regardless of how many pairs are within the radius.
    """
    edges, n_pending = [np.empty((2, 0), np.int64)], 0
    for matches in _iter_pairs_within_radius(_Tile(tile), _Tile(other_tile), radius):
        edges.append(matches)
        n_pending += matches.shape[1]
        if n_pending > len(tile) + len(other_tile):
            edges = [_to_star_edges(np.hstack(edges))]
            n_pending = 0
    return tuple(_to_star_edges(np.hstack(edges)))


class _Tile:
    """Fingerprints sorted by per-nibble popcount, so that each subtile is a contiguous range."""

    def __init__(self, fingerprints: np.ndarray):
        byte_view = fingerprints.view(np.uint8)
        popcounts = (
            np.bitwise_count(byte_view >> 4) << 4 | np.bitwise_count(byte_view & 15)
        ).view(np.int64)
        sort_order = np.argsort(popcounts)
        self.fingerprints = fingerprints[sort_order]
        self.counts = popcounts[sort_order]

    def cut(self, starts: np.ndarray, nibble: int) -> np.ndarray:
        """Split the tile at each start by this nibble's popcount; return its five subtiles' bounds."""
        starts, inverse = np.unique(starts, return_inverse=True)
        prefixes = self.counts[starts] >> _nibble_shift(nibble) & ~15
        boundary_keys = (
            prefixes[:, None] + np.arange(len(_COUNTS) + 1)
        ) << _nibble_shift(nibble)
        return np.searchsorted(self.counts, boundary_keys)[inverse]


def _nibble_shift(nibble: int) -> int:
    return 4 * (_NIBBLES - 1 - nibble)


def _iter_pairs_within_radius(
    left: _Tile, right: _Tile, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs of unequal fingerprints within the radius, in bounded batches of shape (2, n)."""
    for left_start, left_size, right_start, right_size, _ in _iter_small_tile_pairs(
        left, right, radius
    ):
        left_values = left.fingerprints[concat_ranges(left_start, left_size)]
        starts = np.repeat(right_start, left_size)
        sizes = np.repeat(right_size, left_size)
        split_points = (
            np.flatnonzero(np.diff(offsets(sizes)[:-1] // _COMPARISONS_AT_ONCE)) + 1
        )
        for batch in map(slice, [0, *split_points], [*split_points, len(left_values)]):
            right_values = right.fingerprints[
                concat_ranges(starts[batch], sizes[batch])
            ]
            diff_bits = np.repeat(left_values[batch], sizes[batch]) ^ right_values
            matches = np.flatnonzero(
                np.bitwise_count(diff_bits.view(np.uint64)) <= radius
            )
            if (matches := matches[diff_bits[matches] != 0]).size:
                yield np.stack(
                    [right_values[matches] ^ diff_bits[matches], right_values[matches]]
                )


def _iter_small_tile_pairs(
    left: _Tile, right: _Tile, radius: int
) -> Iterator[np.ndarray]:
    """Yield batches of unpruned tile pairs: each tile's start and size, and the remaining radius."""
    root_pair = np.array([[0], [len(left.counts)], [0], [len(right.counts)], [radius]])
    stack = [(0, root_pair)]
    while stack:
        nibble, pairs = stack.pop()
        is_small = (pairs[1] * pairs[3] <= _SMALL_TILE_THRESHOLD) | (nibble == _NIBBLES)
        if is_small.any():
            yield pairs[:, is_small]
        if is_small.all():
            continue
        left_start, _, right_start, _, remaining_radius = pairs[:, ~is_small]
        left_bounds = left.cut(left_start, nibble)
        right_bounds = right.cut(right_start, nibble)
        left_sizes = np.diff(left_bounds)
        right_sizes = np.diff(right_bounds)
        both_nonempty = (left_sizes[:, :, None] > 0) & (right_sizes[:, None, :] > 0)
        parents, i, j = np.nonzero(
            both_nonempty & (_POPCOUNT_DIFFS <= remaining_radius[:, None, None])
        )
        child_ranges = [
            left_bounds[parents, i],
            left_sizes[parents, i],
            right_bounds[parents, j],
            right_sizes[parents, j],
        ]
        child_pairs = np.stack(
            [*child_ranges, remaining_radius[parents] - _POPCOUNT_DIFFS[i, j]]
        )
        for batch_start in range(0, len(parents), _PAIRS_AT_ONCE):
            stack.append(
                (nibble + 1, child_pairs[:, batch_start : batch_start + _PAIRS_AT_ONCE])
            )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with one edge from each node to the lowest."""
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    has_parent = roots < np.arange(len(nodes))
    return np.stack([nodes[has_parent], nodes[roots[has_parent]]])
