"""SimHash near-duplicate detection: fingerprinting, exact comparison (see `tiles`) and grouping."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, to_json, xxhash64
from xxhash import xxh64_intdigest

from contractlake.functions.columns import column, build_struct, unique_column_name
from contractlake.llm.batches import annotate, as_utf8_text
from contractlake.llm.components import contract_to_stars
from contractlake.llm.tiles import TILE_SIZE, link_fingerprints
from contractlake.operators.skew import LOAD_COLUMN, join_salted
from contractlake.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def with_fingerprints(
    rows: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add `fingerprint`, a 64-bit SimHash of the bits set in over half of a text's shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Each shingle's words are
    joined with spaces and hashed with XXH64 (seed 42); repeated shingles count every time. A text
    shorter than a shingle forms a single shingle. Null or blank text gets a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(_fingerprint(text, shingle_words) for text in encoded_texts)
        return {"fingerprint": np.frombuffer(packed, np.int64)}

    return annotate(rows, as_utf8_text(text), fingerprint_batch, "fingerprint long")


def group_near_duplicates(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return each input row's key, `fingerprint` and `component_id` (the lowest key in its group).

    Texts whose fingerprints are within Hamming distance `radius` are linked, and each connected
    component forms a group. All null and blank texts share one group. Rows are grouped by text
    only, even when keys are duplicated, and null keys are ignored when choosing `component_id`.
    Empty input produces empty output.
    """
    texts_df = rows.select(column(key).alias("key"), column(text).alias("text"))
    fingerprints_df = with_fingerprints(texts_df, "text", shingle_words).drop("text")
    return group_fingerprints(fingerprints_df, radius).withColumnRenamed("key", key)


def drop_near_duplicates(
    rows: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the lowest key is kept, with nulls last. Ties on both key and text are broken
    arbitrarily.
    """
    rank_col = unique_column_name(rows, "rank")
    ranked_df = rows.withColumn(
        rank_col,
        build_struct(
            unnamed=column(key).isNull(),
            key=column(key),
            text=xxhash64(as_utf8_text(text)),
        ),
    )
    groups_df = group_near_duplicates(ranked_df, rank_col, text, shingle_words, radius)
    # As JSON, the join key has the same type on both sides, so the join reuses the dedup shuffle.
    representatives_df = groups_df.filter(col(rank_col) == col("component_id")).select(
        to_json(rank_col).alias(rank_col)
    )
    deduplicated_df = ranked_df.withColumn(rank_col, to_json(rank_col)).dropDuplicates(
        [rank_col]
    )
    return deduplicated_df.join(representatives_df, rank_col, "left_semi").drop(
        rank_col
    )


def group_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add `component_id` to a DataFrame with `key` and `fingerprint` columns.

    Fingerprints are deduplicated before comparison. `tile_size` limits the data held per task and
    does not affect the result.
    """
    fingerprints_df = materialize(fingerprints_df)
    row_count = count("*")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("key"), row_count.alias("copies")
        )
    )
    edges_df = link_fingerprints(distinct_df.select("fingerprint"), radius, tile_size)
    roots_df = contract_to_stars(edges_df, tile_size).toDF("fingerprint", "root")
    root = coalesce("root", "fingerprint")
    members_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )
    # Most rows are singletons whose component ID is their own key, so only look up the others.
    representatives_df = materialize(
        members_df.groupBy("root")
        .agg(
            F.min("key").alias("leader"),
            row_count.alias(LOAD_COLUMN),
            F.sum("copies").alias("rows"),
        )
        .filter("rows > 1")
    )
    joined_df = join_salted(
        members_df, representatives_df, ["root"], per_task=tile_size
    )
    components_df = materialize(
        joined_df.select("fingerprint", "leader", col("copies").alias(LOAD_COLUMN))
    )
    return join_salted(
        fingerprints_df, components_df, ["fingerprint"], "left", tile_size
    ).select("key", "fingerprint", coalesce("leader", "key").alias("component_id"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
