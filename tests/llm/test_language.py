"""Test CRF forward-backward against brute force, and language identification on held-out text."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from contractlake import Deliveries
from contractlake.llm.crf import PackedSequences
from contractlake.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from contractlake.llm.queries import document_languages
from contractlake.llm.training import sample_per_class
from tests.llm.corpus import LANGUAGES, collect_by_id, make_documents, random_text
from tests.samples import make_df, collect_rows


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    rng, langs = Random(9), [*LANGUAGES * 40]
    texts = [random_text(rng, 80, lang) for lang in langs]
    return fit_language_model(
        make_documents([*texts, None, "123", "ka ki"], [*langs, "ka", "zz", None])
    )


@pytest.mark.parametrize("piece", [1, 2, 512])
def test_expectations_match_brute_force_path_enumeration(piece):
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 3, 4, 9, 9, 12])
    emissions = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        path_weights = np.exp(
            [
                emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = PackedSequences(bounds, piece).expectations(emissions, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


@pytest.mark.parametrize("stickiness", [1, 30])
def test_chunking_does_not_change_marginals(stickiness):
    emissions = 0.01 * np.random.default_rng(1).normal(size=(3000, 3))
    emissions[[0, 1999], [0, 1]] += [3, 2]
    bounds = np.array([0, 2000, 2001, 3000])
    transitions = stickiness * np.eye(3)
    unchunked, chunked = (
        PackedSequences(bounds, chunk_size).marginals(emissions, transitions)
        for chunk_size in (3000, 50)
    )
    assert chunked == pytest.approx(unchunked, rel=1e-9)


def test_long_sequences_and_extreme_scores_do_not_underflow():
    emissions = np.tile([[5000.0, -5000.0], [-5000.0, 5000.0]], (10_000, 1))
    marginals = PackedSequences(np.array([0, 20_000])).marginals(
        emissions, 5 * np.eye(2)
    )
    assert marginals == pytest.approx(np.tile(np.eye(2), (10_000, 1)))


def test_identifies_language_per_word_in_code_switched_text(model):
    rng, correct, total = Random(1), 0, 0
    segments_per_doc = [
        [(lang, rng.randint(3, 12)) for lang in rng.sample(LANGUAGES, 3)]
        for _ in range(50)
    ]
    texts = [
        ", ".join(random_text(rng, size, lang) for lang, size in segments)
        for segments in segments_per_doc
    ]
    for segments, spans in zip(
        segments_per_doc,
        collect_by_id(identify_languages(make_documents(texts), model), "spans"),
    ):
        expected = [lang for lang, size in segments for _ in range(size)]
        predicted = [
            span["lang"] for span in spans for _ in range(span["start"], span["end"])
        ]
        correct += sum(a == b for a, b in zip(predicted, expected, strict=True))
        total += len(expected)
    assert correct / total >= 0.97


def test_unknown_words_inherit_surrounding_language(model):
    rng = Random(2)
    texts = [
        f"{random_text(rng, 9, lang)} жжж {random_text(rng, 9, lang)}"
        for lang in LANGUAGES
    ]
    spans = collect_by_id(identify_languages(make_documents(texts), model), "spans")
    assert spans == [[{"lang": lang, "start": 0, "end": 19}] for lang in LANGUAGES]


def test_predicts_majority_language_or_und_for_text_without_letters(model):
    rng = Random(3)
    texts = [
        f"{random_text(rng, 10_000, 'ka')} {random_text(rng, 15_000, 'ez')}",
        None,
        "",
        "1 + 2 😀™",
    ]
    rows = collect_by_id(identify_languages(make_documents(texts), model))
    assert model.languages == tuple(sorted(LANGUAGES))
    assert [row["lang_pred"] for row in rows] == ["ez", "und", "und", "und"]
    assert [row["score"] for row in rows] == pytest.approx([0.6, 0, 0, 0], abs=0.01)


@pytest.mark.parametrize(("langs", "expected"), [([], ("und", 0)), (["ka"], ("ka", 1))])
def test_handles_zero_or_one_training_language(langs, expected):
    docs_df = make_documents(["ka ki ku", "ol or em"], langs)
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert collect_rows(predictions_df, "lang_pred", "score") == [expected] * 2


def test_sample_is_capped_keeps_rare_classes_and_ignores_partitioning(spark):
    label = when(col("id") < 3, "rare").when(col("id") > 10, "common")
    df = spark.range(5000).select(col("id").alias("key"), label.alias("label"))
    sample_df, counts = sample_per_class(df, 20)
    assert counts == {"common": 4989, "rare": 3}
    assert collect_rows(sample_df.groupBy("label").count()) == [
        ("common", 20),
        ("rare", 3),
    ]
    assert collect_rows(
        sample_per_class(df.union(df).repartition(5), 20)[0]
    ) == collect_rows(sample_df)


def test_predicts_held_out_documents_without_label_leakage(spark, folders, tmp_path):
    docs_df = Deliveries(spark, folders["medium"]).table("documents")
    predictions_df = make_df(
        collect_by_id(result_df := document_languages(spark, folders["medium"])),
        result_df.schema,
    )
    held_out = collect_by_id(predictions_df.join(docs_df, "doc_id").filter("held_out"))
    assert all(zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row["lang_pred"] == row["lang"] for row in held_out]) >= 0.98

    lang = when(col("held_out"), "wrong").otherwise(col("lang")).alias("lang")
    mislabelled_df = docs_df.join(predictions_df, "doc_id").select(
        "doc_id", "text", lang
    )
    mislabelled_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(document_languages(spark, str(tmp_path))) == collect_by_id(
        predictions_df
    )
