"""Pre-filter join input with a Bloom filter to avoid shuffling rows that cannot match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from contractlake.functions.columns import column

# Maximum number of 64-bit words to broadcast, regardless of key cardinality.
BLOOM_FILTER_WORDS = 2**19


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `probe_df`, without shuffling it, into rows whose keys may be in `build_df` and the rest.

    The Bloom filter is null-safe and has no false negatives. Its false positive rate rises as the
    key count reaches the millions, so it must be followed by an exact join.
    """
    key_cols = list(map(column, keys))
    if probe_df.select(*key_cols).dtypes != build_df.select(*key_cols).dtypes:
        # Equal values of different types have different hashes.
        return probe_df, probe_df.limit(0)
    key_hash = xxhash64(*key_cols)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in bit_positions],
    )
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = probe_df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )
