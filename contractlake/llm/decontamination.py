"""Benchmark contamination detection using SimHash over item-length sliding windows.

A window slides over each document one word at a time. Its fingerprint is looked up with multi-index
hashing (Norouzi, Punjani and Fleet, 2012), which finds every item fingerprint within the Hamming
radius. Each hit gives a candidate position for an item, which is verified by exact shingle overlap.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from contractlake.functions.columns import column, unique_column_name
from contractlake.llm.batches import annotate, as_utf8_text
from contractlake.llm.words import (
    TokenizedTexts,
    offsets,
    split_normalized_words,
    concat_ranges,
    shingle_hashes,
    split_words,
)
from contractlake.operators.combine import union_all
from contractlake.operators.skew import BYTES_PER_TASK, LOAD_COLUMN, join_salted
from contractlake.sources.scratch import IterationCheckpoints, staged

# Fingerprints use word bigrams, because editing a word changes fewer bigrams than longer shingles.
_FEATURE_WORDS = 2
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOW_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a text.

    A window's fingerprint must be within `radius` bits of the item's, and the weighted overlap with
    the item's shingles of `shingle_words` words must reach `threshold` at that position. Item
    lengths are rounded down to buckets that grow by a factor of `size_step`, so a few window
    lengths cover all items. Every window of an item is indexed. A step of 1 uses exact lengths.
    """

    radius: int = 11
    shingle_words: int = 5
    threshold: float = 0.8
    size_step: float = 1.2

    def __post_init__(self) -> None:
        if self.shingle_words < _FEATURE_WORDS:
            raise ValueError(f"A shingle must have at least {_FEATURE_WORDS} words")

    def window_words(self, item_length: int) -> int:
        size = self.shingle_words
        while (
            next_size := max(size + 1, math.floor(size * self.size_step))
        ) <= item_length:
            size = next_size
        return size


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    matching: MatchConfig = MatchConfig(),
    index_words: int = 200_000,
) -> DataFrame:
    """Add `contaminated` and `leaks`, the matched items with their best `similarity` and `place`.

    Words are case-insensitive runs of letters and digits, and `place` is a zero-based word offset.
    Shingles are weighted inversely to the number of distinct items that contain them, so shared
    question templates contribute little. Every verbatim occurrence is detected. Items that are null
    or shorter than a shingle never match. Items with identical text are all reported.

    Null text is treated as empty and is never flagged; an empty benchmark flags nothing. Each row
    is searched independently and in full. Existing columns with the output names are overwritten.

    The benchmark is sent to tasks in blocks of about `index_words` words, with one scan of the
    texts per block. A single block needs no shuffle. Additional blocks checkpoint only their
    matches, keyed by text digest, and these are joined back to `df` once.
    """
    key_type = benchmark.select(column(item_key)).schema[0].dataType.simpleString()
    leaks_type = f"array<struct<item_id {key_type}, similarity double, place long>>"
    digest_col = unique_column_name(df, "digest")
    matches_col = unique_column_name(df, "found")
    empty_leaks = array().cast(leaks_type)

    def search_block(
        texts_df: DataFrame, text_col: str, items: Sequence[_BenchmarkItem]
    ) -> DataFrame:
        index = _BenchmarkIndex(items, matching)
        return annotate(
            texts_df, as_utf8_text(text_col), index.search, f"leaks {leaks_type}"
        )

    def find_matches_by_digest(items: Sequence[_BenchmarkItem]) -> DataFrame:
        annotated_df = search_block(
            df.select(column(text).alias("text")), "text", items
        )
        total_bytes = F.sum(octet_length(as_utf8_text("text"))).alias(LOAD_COLUMN)
        by_digest = annotated_df.filter(F.size("leaks") > 0).groupBy(
            _digest("text").alias(digest_col)
        )
        return by_digest.agg(first("leaks").alias(matches_col), total_bytes)

    pending_block = []
    prior_matches = []
    checkpoints = IterationCheckpoints("leaks")
    for items in _iter_benchmark_blocks(
        benchmark, item_key, item_text, matching.shingle_words, index_words
    ):
        if pending_block:
            # Materialize each pass before starting the next to keep only one index in memory.
            combined = union_all(
                [*prior_matches, find_matches_by_digest(pending_block)]
            ).groupBy(digest_col)
            merged = flatten(collect_list(matches_col)).alias(matches_col)
            prior_matches = [
                checkpoints.store(
                    combined.agg(merged, F.max(LOAD_COLUMN).alias(LOAD_COLUMN))
                )
            ]
        pending_block = items
    if prior_matches:
        df = search_block(df.withColumn(digest_col, _digest(text)), text, pending_block)
        df = join_salted(df, prior_matches[0], [digest_col], "left", BYTES_PER_TASK)
        leaks = concat("leaks", coalesce(matches_col, empty_leaks))
    elif pending_block:
        df, leaks = search_block(df, text, pending_block), col("leaks")
    else:
        leaks = empty_leaks
    output_columns = {"leaks": sort_array(leaks), "contaminated": F.size(leaks) > 0}
    return df.withColumns(output_columns).drop(digest_col, matches_col)


def drop_contaminated(
    df: DataFrame, benchmark: DataFrame, text: str = "text", **options: object
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the original columns."""
    row_col = unique_column_name(df, "row")
    packed_df = df.select(struct("*").alias(row_col), as_utf8_text(text).alias("text"))
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter(~col("contaminated")).select(f"{row_col}.*")


class HammingIndex:
    """Index for finding all stored fingerprints within a Hamming radius of a query.

    If two fingerprints differ in r bits, one of their four blocks differs in at most r // 4 bits.
    Each block's table therefore indexes a fingerprint under every value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self.tables = []
        for block in _split_fingerprints(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable").astype(np.int32) // len(
                flip_masks
            )
            self.tables.append(
                (bucket_sizes > 0, offsets(bucket_sizes).astype(np.int32), entries)
            )

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, stored indices). Pairs may be duplicated."""
        for block, (is_occupied, bounds, entries) in zip(
            _split_fingerprints(queries), self.tables
        ):
            active_queries = np.flatnonzero(is_occupied.take(block))
            keys = block[active_queries].astype(np.intp)
            starts = bounds[keys]
            sizes = bounds[keys + 1] - bounds[keys]
            # Bound the number of pairs per batch, even when buckets are skewed.
            batch_size = max(1, (_WINDOW_BATCH_SIZE << 7) // int(sizes.max(initial=1)))
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(active_queries), batch_size)
            ):
                query_indices = np.repeat(active_queries[batch], sizes[batch])
                stored_indices = entries[concat_ranges(starts[batch], sizes[batch])]
                in_radius = (
                    np.bitwise_count(
                        queries[query_indices] ^ self.fingerprints[stored_indices]
                    )
                    <= self.radius
                )
                if in_radius.any():
                    yield query_indices[in_radius], stored_indices[in_radius]


class BitPrefixSums:
    """Per-bit prefix sums over hashes, used to compute any window's SimHash by subtraction.

    Several counters are packed into each 64-bit word. Overflow into adjacent counters cancels out
    in the subtraction, as long as a single window's count fits in one counter.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self.counter = np.min_scalar_type(max_window_size)
        bits = np.zeros((len(hashes) + 1, 64), self.counter)
        bits[1:] = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        self.totals = np.cumsum(bits.view(np.uint64), axis=0)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of every window of `window_size` consecutive hashes."""
        counts = (self.totals[window_size:] - self.totals[:-window_size]).view(
            self.counter
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class _BenchmarkItem(NamedTuple):
    """A deduplicated benchmark text with its IDs, words and item count per shared shingle."""

    ids: list
    words: str
    shared: dict[str, int]

    def weight(self, shingles: Counter[str]) -> float:
        return sum(
            count / self.shared.get(shingle, 1) for shingle, count in shingles.items()
        )


class _BenchmarkIndex:
    """Index over one block of benchmark items, with a `HammingIndex` per window length."""

    def __init__(self, items: Sequence[_BenchmarkItem], matching: MatchConfig):
        self.items, self.matching = items, matching
        words = split_words(pa.array([item.words for item in items]))
        hashes = shingle_hashes(words, _FEATURE_WORDS)
        by_length = defaultdict(list)
        for item_idx, (start, size) in enumerate(
            zip(words.bounds, words.sizes().tolist())
        ):
            length = matching.window_words(size) - _FEATURE_WORDS + 1
            item_hashes = hashes[start : start + size - _FEATURE_WORDS + 1]
            fingerprints = BitPrefixSums(item_hashes, length).fingerprints(length)
            by_length[length].append(
                (
                    fingerprints,
                    np.full(len(fingerprints), item_idx),
                    np.arange(len(fingerprints)),
                )
            )
        self.windows = {}
        for length, parts in by_length.items():
            fingerprints, item_indices, window_offsets = map(
                np.concatenate, zip(*parts)
            )
            self.windows[length] = (
                HammingIndex(fingerprints, matching.radius),
                item_indices,
                window_offsets,
            )

    def search(self, texts: pa.Array) -> dict[str, list]:
        words = split_normalized_words(texts)
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        for text_idx, item_idx, start in self._candidates(words):
            best_similarity = best_matches.get((text_idx, item_idx), (0.0,))[0]
            if best_similarity < 1:
                similarity, position = self._verify(
                    words, text_idx, self.items[item_idx], start
                )
                if (
                    similarity >= self.matching.threshold
                    and similarity > best_similarity
                ):
                    best_matches[text_idx, item_idx] = (similarity, position)
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), best_match in best_matches.items():
            leaks[text_idx] += [
                (item_id, *best_match) for item_id in self.items[item_idx].ids
            ]
        return {"leaks": leaks}

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, item start offset) for each fingerprint match."""
        hashes = shingle_hashes(words, _FEATURE_WORDS)
        max_window_size = max(self.windows)
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            prefix_sums = BitPrefixSums(
                hashes[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + max_window_size - 1
                ],
                max_window_size,
            )
            candidates = set()
            for length, (index, item_indices, window_offsets) in self.windows.items():
                for positions, stored_indices in index.near(
                    prefix_sums.fingerprints(length)[:_WINDOW_BATCH_SIZE]
                ):
                    text_indices = (
                        np.searchsorted(words.bounds, batch_start + positions, "right")
                        - 1
                    )
                    in_bounds = (
                        batch_start + positions + length + _FEATURE_WORDS - 1
                        <= words.bounds[text_indices + 1]
                    )
                    triples = np.stack(
                        [
                            text_indices,
                            item_indices[stored_indices],
                            batch_start + positions - window_offsets[stored_indices],
                        ]
                    )
                    candidates.update(zip(*triples[:, in_bounds].tolist()))
            yield from sorted(candidates)

    def _verify(
        self, words: TokenizedTexts, text_idx: int, item: _BenchmarkItem, start: int
    ) -> tuple[float, int]:
        """Return the item's weighted shingle containment near `start` and the match position."""
        shingle_size = self.matching.shingle_words
        item_words = item.words.split(" ")
        text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        # Pad the range, since a few inserted or deleted words can shift the rest of the item.
        start, end = max(text_start, start - shingle_size), min(
            text_end, start + len(item_words) + shingle_size
        )
        text_shingles = _shingles(
            words.vocabulary.take(words.codes[start:end]).to_pylist(), shingle_size
        )
        item_shingles = Counter(_shingles(item_words, shingle_size))
        match_offset = next(
            (i for i, shingle in enumerate(text_shingles) if shingle in item_shingles),
            0,
        )
        return (
            item.weight(item_shingles & Counter(text_shingles))
            / item.weight(item_shingles),
            start + match_offset - text_start,
        )


def _digest(text: str) -> Column:
    return unhex(sha2(as_utf8_text(text), 256))


def _split_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _shingles(words: list[str], size: int) -> list[str]:
    return list(map(" ".join, zip(*[words[offset:] for offset in range(size)])))


def _iter_benchmark_blocks(
    benchmark: DataFrame, key: str, text: str, shingle_words: int, index_words: int
) -> Iterator[list[_BenchmarkItem]]:
    """Yield deduplicated items in blocks of at most `index_words` words plus one item.

    Items shorter than one shingle are skipped.
    """

    def tokenize_and_shingle(texts: pa.Array) -> dict[str, list]:
        words = split_normalized_words(texts)
        word_lists = pa.LargeListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes)
        )
        items = word_lists.to_pylist()
        return {
            "words": [" ".join(item) for item in items],
            "shingles": [list(set(_shingles(item, shingle_words))) for item in items],
        }

    keyed_df = benchmark.select(
        struct(column(key).alias("id")).alias("item"), as_utf8_text(text)
    )
    tokenized_df = annotate(
        keyed_df.toDF("item", "text"),
        col("text"),
        tokenize_and_shingle,
        "words string, shingles array<string>",
    )
    deduplicated_df = (
        tokenized_df.filter(F.size("shingles") > 0)
        .groupBy("words")
        .agg(
            collect_set("item")["id"].alias("ids"), first("shingles").alias("shingles")
        )
        .withColumn("number", monotonically_increasing_id())
    )
    with staged(deduplicated_df) as items_df:
        shingles_df = items_df.select("number", explode("shingles").alias("shingle"))
        shared_counts_df = (
            shingles_df.join(
                shingles_df.groupBy("shingle").count().filter("count > 1"), "shingle"
            )
            .groupBy("number")
            .agg(
                map_from_entries(collect_list(struct("shingle", "count"))).alias(
                    "shared"
                )
            )
        )
        # Sort by length so that each block needs only a few window lengths.
        sorted_df = items_df.join(shared_counts_df, "number", "left").orderBy(
            F.length("words"), "words"
        )
        block, word_count = [], 0
        for ids, words, counts in sorted_df.select(
            "ids", "words", "shared"
        ).toLocalIterator():
            block.append(_BenchmarkItem(ids, words, counts or {}))
            word_count += words.count(" ") + 1
            if word_count >= index_words:
                yield block
                block, word_count = [], 0
        if block:
            yield block
