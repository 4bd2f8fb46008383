"""Test fuzzy matching, context-aware toxicity scoring, model fitting and held-out evaluation.

The insults in this module are synthetic test data.
"""

import zlib
from functools import cache
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from contractlake import Deliveries
from contractlake.llm.fuzzy import TermTrie, max_edit_distance
from contractlake.llm.insults import COMMON_INSULTS, DEFAULT_ALLOWLIST
from contractlake.llm.lexicon import fit_toxicity_model
from contractlake.llm.queries import toxicity_scores
from contractlake.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.corpus import collect_by_id, make_documents, random_text
from tests.samples import make_df

MODEL = ToxicityModel(
    {"idiot": 1, "stupid": 1, "scum": 1, "imbecil*": 1}, frozenset({"idiom"})
)


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b),
        distance(a, b[1:]),
        distance(a[1:], b[1:]) - (a[0] == b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]))
    return 1 + min(costs)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.from_regex(r"[abñ]{3,11}\*?", fullmatch=True), max_size=8, unique=True),
    st.lists(st.text("abñx", max_size=13), max_size=30),
    st.randoms(use_true_random=True),
)
def test_trie_finds_closest_term_within_max_edit_distance(terms, words, rng):
    for term in terms * 3:
        letters = list(term.rstrip("*"))
        for _ in range(rng.randint(0, 3)):
            index = rng.randrange(len(letters) + 1)
            pair = letters[index : index + 2]
            letters[index : index + 2] = rng.choice(
                [pair[::-1], pair[1:], ["x", *pair]]
            )
        words.append("".join(letters))

    def find_closest(word: str) -> tuple[int, int] | None:
        prefix_matches = [
            (0, n)
            for n, t in enumerate(terms)
            if t[-1] == "*" and word.startswith(t[:-1])
        ]
        distances = [
            (distance(word, t), n) for n, t in enumerate(terms) if t[-1] != "*"
        ]
        return min(
            prefix_matches
            + [(d, n) for d, n in distances if d <= max_edit_distance(terms[n])],
            default=None,
        )

    indices, edits = TermTrie(terms).closest(pa.array(words, pa.string()))
    assert [(e, n) if n >= 0 else None for n, e in zip(indices, edits)] == list(
        map(find_closest, words)
    )


def test_trie_handles_max_term_length_boundary():
    trie = TermTrie(["a" * 60, "bb*"])
    indices, _ = trie.closest(pa.array(["a" * 62, "a" * 63, "a" * 5000, "b" * 5000]))
    assert indices.tolist() == [0, -1, -1, 1]
    with pytest.raises(ValueError, match="letters"):
        TermTrie(["a" * 61])


def test_detects_misspelled_and_obfuscated_terms_without_false_positives():
    text = "STPUID, idi0t; 5tup1d st*pid!! an idiom, a scam, imbeciles stupidd-idot$$$ 1d107 10107"
    [hits] = collect_by_id(score_toxicity(make_documents([text]), MODEL), "hits")
    assert [(hit["place"], hit["term"], hit["edits"]) for hit in hits] == [
        (0, "stupid", 1),
        (1, "idiot", 0),
        (2, "stupid", 0),
        (3, "stupid", 1),
        (8, "imbecil*", 0),
        (9, "stupid", 1),
        (10, "idiot", 1),
        (11, "idiot", 0),
    ]


def test_detects_terms_with_repeated_letters():
    [hits] = collect_by_id(
        score_toxicity(make_documents(["stuuuupiiiid SCUMMMM idi0000t zzz"]), MODEL),
        "hits",
    )
    assert [hit["term"] for hit in hits if not hit["edits"]] == [
        "stupid",
        "scum",
        "idiot",
    ]


def test_default_lexicon_flags_insults_but_not_similar_benign_words():
    toxic_texts = [
        "you utter idoit",
        "du bist ein Dumkopf",
        "tu es un connard",
        "tú, gilipolas",
    ]
    benign_text = (
        "idiom banker batch pitch witch boron salad carbón idioma connaisse canard"
    )
    texts = [*toxic_texts, benign_text, 'the word "idiot" comes from Greek']
    scores = collect_by_id(
        score_toxicity(
            make_documents(texts), ToxicityModel(COMMON_INSULTS, DEFAULT_ALLOWLIST)
        )
    )
    assert [row["score"] >= 0.3 for row in scores] == [True] * 4 + [False] * 2
    assert scores[4]["hits"] == []


def test_quoted_insults_score_lower_than_direct_abuse():
    texts = [
        "you are an idiot and everyone knows",
        "the coach is an idiot everyone knows",
        "a fan called the coach an idiot",
        'the banner read "you big idiot", sadly',
        "the word « idiot » comes from Greek",
        "nothing rude at all is written here",
    ]
    scores = collect_by_id(score_toxicity(make_documents(texts), MODEL), "score")
    assert scores == sorted(set(scores), reverse=True)
    assert scores[1] > 0.5 and scores[3] < 0.3


def test_quote_discount_requires_nearby_enclosing_quotes_in_same_document():
    padding = "and so on " * 10
    texts = [
        '"fine" idiot "fine"',
        f'"{padding} idiot {padding}"',
        'he wrote "',
        "idiot",
        'yes"',
        "'idiot'.",
    ]
    hits = collect_by_id(
        score_toxicity(make_documents(texts).orderBy("doc_id").coalesce(1), MODEL),
        "hits",
    )
    assert [hit["weight"] for doc_hits in hits for hit in doc_hits] == [1, 1, 1, 0.2]


@pytest.fixture(scope="module")
def learned() -> ToxicityModel:
    rng = Random(2)
    insults = ["zorblat", "snivvel", "grumph", "grumphs", "grumphing", "grumphed"]
    toxic_texts = [
        f"{random_text(rng, 30)} {rng.choice(insults)} {random_text(rng, 30)}"
        for _ in range(90)
    ]
    near_duplicates = [
        f"{toxic_texts[0]} bystander {random_text(rng, 1)}" for _ in range(40)
    ]
    benign_texts = [
        random_text(rng, 60) + " zorblad" * (n % 20 == 0) for n in range(400)
    ]
    texts = [*toxic_texts, *near_duplicates, *benign_texts, None]
    labels = [(n, int(n < 130)) for n in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (999, 1),
        (5, None),
    ]
    fit_options = {"seeds": {"scum": 1}, "innocent": ["snivvet"]}
    return fit_toxicity_model(
        make_documents(texts), make_df(labels, "doc_id long, toxic int"), **fit_options
    )


def test_fit_learns_terms_stems_and_allowlist_without_overfitting_duplicates(learned):
    assert {"zorblat", "snivvel", "grumph*", "scum"} <= set(learned.terms)
    assert all(term[:4] in ("zorb", "sniv", "grum", "scum") for term in learned.terms)
    assert {"zorblad", "snivvet"} <= learned.innocent


def test_fit_downweights_seed_terms_found_in_benign_texts():
    rng = Random(4)
    texts = [
        f"{random_text(rng, 30)} {'zorblat' if n < 20 else 'pond scum'}"
        for n in range(58)
    ]
    labels_df = make_df([(n, int(n < 20)) for n in range(58)], "doc_id long, toxic int")
    terms = fit_toxicity_model(
        make_documents(texts), labels_df, seeds={"scum": 1, "unseen": 0.7}
    ).terms
    assert (terms["scum"], terms["unseen"]) == (0.05, 0.7)


def test_fitted_model_detects_unseen_variants(learned):
    rng = Random(3)
    texts = [
        f"{random_text(rng, 40)} {word}"
        for word in ("snivel", "grumphy", "zorblad", "bystander")
    ]
    scores = collect_by_id(score_toxicity(make_documents(texts), learned), "score")
    assert [score >= 0.3 for score in scores] == [True, True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0), (1, 1)], [(7, 0), (8, 1)]])
def test_fit_learns_no_terms_from_insufficient_labels(labels):
    model = fit_toxicity_model(
        make_documents(["a text", None]), make_df(labels, "doc_id long, toxic int")
    )
    assert not model.terms


def test_predicts_held_out_labels_without_leakage(spark, folders, tmp_path):
    deliveries = Deliveries(spark, folders["medium"])
    scores_df = make_df(
        collect_by_id(result_df := toxicity_scores(spark, deliveries.folder)),
        result_df.schema,
    )
    labelled_df = scores_df.join(deliveries.table("labels"), "doc_id")
    held_out = collect_by_id(labelled_df.filter("held_out"))
    assert all(zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2 for row in held_out)
    true_positives = sum(row["predicted"] and row["toxic"] for row in held_out)
    assert (
        2 * true_positives / sum(row["predicted"] + row["toxic"] for row in held_out)
        >= 0.9
    )

    flipped_label = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labelled_df.select("doc_id", flipped_label.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = deliveries.table("documents").select("doc_id", "text").repartition(5)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        scores_df
    )
