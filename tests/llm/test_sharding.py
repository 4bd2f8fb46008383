"""Test jump hashing against the published algorithm and slot assignment against a local sort."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when
from xxhash import xxh64_intdigest

from contractlake.llm.queries import document_shards
from contractlake.llm.sharding import (
    assign_shards,
    jump_hash,
    compute_shard_id,
    write_shards,
)
from contractlake.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.samples import collect_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_reference(shards):
    keys = np.append(KEYS[:2000], np.array([0, 1, 2**63, 2**64 - 1], np.uint64))
    expected = [reference_jump_hash(key, shards) for key in keys.tolist()]
    assert jump_hash(keys.view(np.int64), shards).tolist() == expected


@pytest.mark.parametrize(("before", "after"), [(8, 9), (8, 12), (100, 101)])
def test_resharding_stays_balanced_and_only_moves_keys_to_new_shards(before, after):
    old = jump_hash(KEYS, before)
    new = jump_hash(KEYS, after)
    assert (new[old != new] >= before).all()
    assert (old != new).mean() == pytest.approx(1 - before / after, rel=0.1)
    assert np.bincount(new) == pytest.approx(len(KEYS) / after, rel=0.2)


def test_assigns_shards_and_slots_by_doc_id_hash(spark, tmp_path):
    texts = EDGE_CASE_TEXTS * 30
    make_documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    with settings(spark, NO_COALESCE_CONF):
        rows = collect_rows(document_shards(spark, str(tmp_path)))

    hashes = [xxh64_intdigest(str(n).encode(), 42) for n in range(len(texts))]
    shard_counts, expected = Counter(), []
    for n in sorted(range(len(texts)), key=lambda n: hashes[n] ^ 2**63):
        data = (texts[n] or "").encode()
        shard = reference_jump_hash(hashes[n], 8)
        assignment = (shard, shard_counts[shard], reference_jump_hash(hashes[n], 9))
        expected.append((n, len(data) + 1, zlib.crc32(data), "key", *assignment))
        shard_counts[shard] += 1
    assert rows == sorted(expected)


@pytest.mark.parametrize("hot", [7, None])
def test_slot_assignment_spreads_skewed_key_across_tasks(spark, hot):
    key = when(col("id") % 4 == 0, col("id") + 100).otherwise(lit(hot))
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            spark.range(0, 8000, 1, 8).select(key.alias("doc_id")), 3
        )
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert (
        sum(map(len, slots_by_shard.values())) == 8000
        and max(map(len, slots_by_shard.values())) > 6000
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in sharded_df.inputFiles()) < 2500
    )


def test_write_shards_partitions_by_shard_and_sorts_by_slot(tmp_path):
    write_shards(
        assign_shards(make_documents(["text"] * 50), 2), str(tmp_path / "shards")
    )
    files = [
        file
        for shard in (0, 1)
        for file in tmp_path.glob(f"shards/shard={shard}/*.parquet")
    ]
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert sum(map(len, slots)) == 50 and all(part == sorted(part) for part in slots)


def test_rejects_zero_shards():
    with pytest.raises(ValueError, match="positive"):
        compute_shard_id("doc_id", 0)
