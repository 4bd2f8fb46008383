"""Test SimHash fingerprints, tiling and connected components against brute-force references."""

import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from contractlake.llm.components import contract_to_stars
from contractlake.llm.queries import near_duplicates
from contractlake.llm.simhash import drop_near_duplicates, group_fingerprints
from contractlake.llm.tiles import CountGrid, spanning_links
from contractlake.session import settings
from contractlake.sources.scratch import shared_folder
from tests.compare import get_executed_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, words
from tests.samples import make_df, collect_rows


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [tokens[n : n + 3] for n in range(max(1, len(tokens) - 2))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return components


def reference_simhash_groups(fingerprints: list[int], radius: int = 3) -> list[int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(len(fingerprints), edges)


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rng = Random(10)
    texts = [*EDGE_CASE_TEXTS, "TWO \n words", "école Straße", "ÉCOLE Straße"]
    for _ in range(6):
        tokens = words(rng, 400)
        for _ in range(20):
            tokens[rng.randrange(400)] = "edited"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    make_documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    groups = reference_simhash_groups(fingerprints)
    expected = [(n, f"{fingerprints[n]:016x}", group) for n, group in enumerate(groups)]
    assert collect_rows(near_duplicates(spark, str(tmp_path))) == expected
    assert any(
        (fingerprints[n] ^ fingerprints[group]).bit_count() > 3
        for n, group in enumerate(groups)
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(3, 4), (3, 10_000), (0, 50), (5, 30)]
)
def test_tiling_and_pair_pruning_preserve_components(radius, tile_size):
    rng, fingerprints = Random(radius), []
    for base in [0, 2**64 - 1, 2**32 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        masks = [
            sum(1 << bit for bit in rng.sample(range(64), n))
            for n in (0, 0, 2, 3, 4, 5)
        ]
        fingerprints += [base ^ mask for mask in masks]
    # These have equal bit counts in their first nibbles, so their grid cell needs many tiles.
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(12), 6)) | 255 << 40 for _ in range(60)
    ]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(list(enumerate(signed)), "key long, fingerprint long")
    actual = collect_by_id(
        group_fingerprints(df, radius, tile_size), "component_id", "key"
    )
    assert actual == reference_simhash_groups(fingerprints, radius)


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_splitting_large_tiles_preserves_components(radius):
    rng = np.random.default_rng(radius)
    # Force maximum split depth: half the values vary in few bits, the rest have equal bit counts.
    masked = rng.integers(-(2**63), 2**63, 1500) & np.int64(-0x0FF0F0FFFF0FF0F1)
    single_bits = 1 << (4 * np.arange(16) + rng.integers(0, 2, (1500, 16)))
    fingerprints = rng.permutation(np.unique([*masked, *single_bits.sum(axis=1)]))
    left = fingerprints[:1400]
    right = fingerprints[1400:]
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= radius
    )
    indices = {value: index for index, value in enumerate(fingerprints)}
    edges = [
        (indices[high], indices[low])
        for high, low in zip(*spanning_links(left, right, radius))
    ]
    expected = reference_connected_components(
        len(fingerprints), zip(rows, columns + len(left))
    )
    assert (
        edges and reference_connected_components(len(fingerprints), edges) == expected
    )


def test_grid_resolution_increases_with_corpus_size():
    assert [CountGrid.fitting(10**n, 2**20, 3).nibbles for n in (0, 7, 9, 11)] == [
        2,
        2,
        6,
        9,
    ]
    assert len(CountGrid(2, radius=3).steps()) == 13


def test_dense_cluster_produces_linear_edge_count():
    cluster = np.array(
        [(1 << a) | (1 << b) for a, b in combinations(range(62), 2)], np.int64
    )
    high, low = spanning_links(cluster, cluster, radius=3)
    assert len(high) == len(cluster) - 1 and set(low) == {3}


@pytest.mark.parametrize("per_task", [5, 1000])
def test_star_contraction_matches_reference_and_leaves_one_scratch_dir(spark, per_task):
    rng = Random(5)
    nodes = rng.sample(range(120), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:100]),
    ] * 2
    scratch_dir = Path(shared_folder(spark).uri.removeprefix("file:"))
    existing_dirs = set(scratch_dir.glob("links-*"))
    edges_df = make_df(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    stars_df = contract_to_stars(edges_df, per_task)
    assert collect_rows(stars_df) == [
        (n, g)
        for n, g in enumerate(reference_connected_components(120, edges))
        if n != g
    ]
    assert len(set(scratch_dir.glob("links-*")) - existing_dirs) == 1


def test_keeps_one_row_per_group_with_null_or_duplicate_keys():
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df([*rows, (9, None), (8, " ")], "doc_id long, text string")
    )
    actual = sorted(
        (" ".join(text.lower().split()), key)
        for key, text in collect_rows(deduplicated_df)
    )
    assert actual == [("", 8), ("a b", 2), ("c", None), ("d", 2)]


def test_drop_near_duplicates_shuffles_text_once(spark, folders):
    df = spark.read.parquet(f"{folders['small']}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(drop_near_duplicates(df))
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
