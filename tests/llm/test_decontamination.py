"""Test fingerprints and the Hamming index against brute force, and benchmark leak detection."""

import re
from random import Random

import numpy as np
import pytest

from contractlake import Deliveries
from contractlake.llm.decontamination import (
    BitPrefixSums,
    HammingIndex,
    MatchConfig,
    find_contamination,
)
from contractlake.llm.queries import benchmark_leaks
from tests.compare import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
    words,
)
from tests.samples import make_df


def leaks(
    texts: list[str | None], items: list[str | None], **options
) -> list[list[tuple]]:
    benchmark_df = make_df(list(enumerate(items)), "item_id long, text string")
    docs_df = make_documents(texts).orderBy("doc_id").coalesce(1)
    leaks_per_doc = collect_by_id(
        find_contamination(docs_df, benchmark_df, **options), "leaks"
    )
    return [[tuple(leak.values()) for leak in doc_leaks] for doc_leaks in leaks_per_doc]


@pytest.mark.parametrize("size", [1, 2, 17, 255, 256, 700])
def test_prefix_sum_fingerprints_match_brute_force(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, 900, np.uint64
    ) | np.uint64(0xFF00)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    majority_masks = [
        2 * bits[n : n + size].sum(axis=0) > size for n in range(901 - size)
    ]
    expected = [
        sum(1 << bit for bit in np.flatnonzero(mask).tolist())
        for mask in majority_masks
    ]
    assert BitPrefixSums(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_search_matches_brute_force(radius):
    rng = Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(200)] + [0] * 300
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(9000)
    ]
    queries = np.array([rng.choice(indexed) ^ mask for mask in flip_masks], np.uint64)
    indexed = np.array(indexed, np.uint64)
    matches = np.zeros((len(queries), len(indexed)), bool)
    for pairs in HammingIndex(indexed, radius).near(queries):
        matches[pairs] = True
    assert (matches == (np.bitwise_count(queries[:, None] ^ indexed) <= radius)).all()


@pytest.mark.parametrize(
    "options",
    [{}, {"matching": MatchConfig(radius=0, size_step=1)}, {"index_words": 400}],
    ids=["ladder", "exact sizes", "several blocks"],
)
def test_finds_verbatim_items_at_correct_offsets(options):
    rng = Random(8)
    items = [random_text(rng, size) for size in [*range(5, 40), 300]]
    offsets = [rng.choice([0, 1, 50, 8190, 9000]) for _ in items]
    texts = [
        f"{random_text(rng, offset, 'ol')} {item} {random_text(rng, rng.choice([0, 30]), 'ol')}"
        for item, offset in zip(items, offsets)
    ]
    assert leaks(texts, items, **options) == [
        [(n, 1.0, offset)] for n, offset in enumerate(offsets)
    ]


def test_multi_block_index_matches_single_block_without_persisting_text(
    spark, tmp_path
):
    rng = Random(7)
    items = [random_text(rng, size) for size in (10, 20, 30, 40)]
    texts = [
        " ".join(items),
        *[items[0]] * 5,
        items[3],
        random_text(rng, 50),
        *EDGE_CASE_TEXTS,
    ]
    clashing_df = with_clashing_columns(
        make_documents(texts), "leaks", "_digest_0", "_found_0", "_load"
    )
    clashing_df.write.parquet(str(tmp_path / "texts"))
    docs_df = spark.read.parquet(str(tmp_path / "texts"))
    benchmark_df = make_df(list(enumerate(items)), "item_id long, text string")
    single_block_df, multi_block_df = (
        find_contamination(docs_df, benchmark_df, index_words=n) for n in (1000, 1)
    )
    assert get_executed_plan(multi_block_df).count("ArrowEvalPython") == 1
    assert multi_block_df.dtypes == single_block_df.dtypes and collect_by_id(
        multi_block_df
    ) == collect_by_id(single_block_df)
    assert [
        len(doc_leaks) for doc_leaks in collect_by_id(multi_block_df, "leaks")[:8]
    ] == [4, 1, 1, 1, 1, 1, 1, 0]
    intermediate_files = set(multi_block_df.inputFiles()) - set(docs_df.inputFiles())
    assert "text" not in spark.read.parquet(*intermediate_files).columns


def test_matching_ignores_case_punctuation_and_whitespace():
    item = "Wie groß ist die Straße, die zum Café führt?"
    texts = [
        f"<p>{item.upper()}</p>",
        "x:" + item.replace(" ", " |\n ").replace("é", "e\u0301"),
    ]
    assert leaks(texts, [item]) == [[(0, 1.0, 1)]] * 2


def test_matches_lightly_edited_but_not_truncated_or_reordered_items():
    rng = Random(9)
    items = [words(rng, rng.randrange(40, 70)) for _ in range(60)]
    edited = [
        [*item[:20], *["new"] * (n % 3), *item[21:]] for n, item in enumerate(items)
    ]
    truncated = [item[:20] for item in items]
    reordered = [
        [w for n in range(len(item), -4, -4) for w in item[max(0, n) : n + 4]]
        for item in items
    ]
    variants = [*edited, *truncated, *reordered]
    texts = [
        f"{random_text(rng, 80)} {' '.join(variant)} {random_text(rng, 80)}"
        for variant in variants
    ]
    actual = leaks(texts, [" ".join(item) for item in items])
    assert sum(map(len, actual[:60])) >= 57 and not any(actual[60:])
    assert all(
        item_id == n and 0.8 <= overlap < 1
        for n, doc_leaks in enumerate(actual)
        for item_id, overlap, _ in doc_leaks
    )


def test_shared_template_is_not_flagged_as_contamination():
    rng = Random(11)
    template = random_text(rng, 60)
    items = [f"{template} {random_text(rng, 8, 'ol')}" for _ in range(20)]
    actual = leaks([f"{template} {random_text(rng, 8, 'ez')}", items[3]], items)
    assert actual == [[], [(3, 1.0, 0)]]


def test_handles_edge_case_items_and_does_not_match_across_documents():
    item = "one two three four five six seven eight"
    texts = [
        "one two three four",
        "five six seven eight",
        item,
        "same " * 30_000,
        *EDGE_CASE_TEXTS[:6],
    ]
    actual = leaks(texts, [item, item.upper(), None, "", "one", "same " * 6])
    assert actual == [[], [], [(0, 1.0, 0), (1, 1.0, 0)], [(5, 1.0, 0)], *[[]] * 6]
    assert leaks([item], []) == leaks([item], [None]) == [[]]


def test_benchmark_leaks_query_matches_substring_search(spark, folders):
    def load_normalized_texts(table: str, key: str) -> list[str]:
        texts = collect_by_id(
            Deliveries(spark, folders["medium"]).table(table), "text", key
        )
        return [
            " {} ".format(" ".join(re.findall(r"\w+", text.casefold())))
            for text in texts
        ]

    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        sum(item in text for item in items)
        for text in load_normalized_texts("documents", "doc_id")
    ]
    assert collect_by_id(
        benchmark_leaks(spark, folders["medium"]), "n_items"
    ) == expected and any(expected)
