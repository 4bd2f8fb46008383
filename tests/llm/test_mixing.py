"""Test that sampling rates reach the least-squares optimum and mixtures match their targets."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from contractlake import Deliveries
from contractlake.llm.domains import (
    DomainModel,
    fit_domain_model,
    with_domain_posteriors,
)
from contractlake.llm.mixing import (
    MixtureConfig,
    SamplingRates,
    fit_sampling_rates,
    resample_to_mixture,
    with_sampling_rates,
)
from contractlake.llm.queries import MIXTURE, mixture_rates
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents, random_text
from tests.samples import make_df

SCORED_SCHEMA = "doc_id long, tokens long, posteriors array<double>"
LANGS = ["ka"] * 2100 + ["ol"] * 600 + ["ez"] * 300


def fit_and_apply_rates(
    rows: list[tuple], mixture: MixtureConfig
) -> tuple[list[float], SamplingRates]:
    scored_df = make_df([(n, *row) for n, row in enumerate(rows)], SCORED_SCHEMA)
    rates = fit_sampling_rates(
        scored_df, "abc"[: len(rows[0][1])], mixture, tolerance=2e-5
    )
    return collect_by_id(with_sampling_rates(scored_df, rates), "rate"), rates


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(5)
    return [random_text(rng, rng.randint(20, 60), lang) for lang in LANGS]


@pytest.fixture(scope="module")
def model(texts) -> DomainModel:
    labels = [*list(enumerate(LANGS))[::10], (1, None), (None, "ka"), (10**6, "absent")]
    return fit_domain_model(
        make_documents(texts), make_df(labels, "doc_id long, domain string")
    )


def test_rates_equal_target_over_available_tokens_for_hard_assignments():
    rows = [(600, [1, 0]), (200, [1, 0]), (200, [0, 1])]
    assert fit_and_apply_rates(rows, MixtureConfig({"a": 1, "b": 1}))[
        0
    ] == pytest.approx([0.625, 0.625, 2.5])


def test_rates_reach_targets_for_soft_assignments():
    # Rates based only on each document's most likely domain would miss these targets.
    rows = [(1000, [0.9, 0.1]), (1000, [0.4, 0.6])]
    rates, fit = fit_and_apply_rates(rows, MixtureConfig({"a": 1, "b": 1}))
    assert rates == pytest.approx([0.4, 1.6], abs=0.01)
    assert fit.expected == pytest.approx({"a": 1000, "b": 1000}, rel=0.005)


def test_infeasible_targets_yield_bounded_least_squares_optimum():
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([1.5, 0.3, 0.1], 60).round(3)
    tokens = rng.integers(1, 99, 60)
    mixture = MixtureConfig({"a": 0, "b": 1, "c": 3}, max_rate=2)
    rates, fit = fit_and_apply_rates(
        list(zip(tokens.tolist(), posteriors.tolist())), mixture
    )

    domain_tokens = posteriors * tokens[:, None]
    targets = np.array(list(fit.targets.values()))
    available_tokens = domain_tokens.sum(axis=0)
    optimal_rates = np.zeros(60)
    for n in [*range(60)] * 300:
        weighted = domain_tokens[n] / available_tokens
        step = (
            weighted
            @ (optimal_rates @ domain_tokens - targets)
            / (weighted @ domain_tokens[n])
        )
        optimal_rates[n] = np.clip(optimal_rates[n] - step, 0, 2)
    assert (min(rates), max(rates)) == (0, 2)
    assert rates @ domain_tokens == pytest.approx(
        optimal_rates @ domain_tokens, rel=0.01
    )


def test_handles_unknown_excluded_and_empty_domains():
    rows = [(100, [1, 0, 0]), (100, [0, 1, 0]), (0, [0, 0, 1])]
    assert fit_and_apply_rates(rows, MixtureConfig({"a": 1, "unknown": 5}))[0] == [
        2,
        0,
        1,
    ]
    assert (
        fit_and_apply_rates(rows, MixtureConfig({"unknown": 1}, budget=0.5))[0]
        == [0.5] * 3
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"a": -1})


def test_classifies_unlabelled_texts_and_scores_edge_cases(texts, model):
    rows = collect_by_id(
        with_domain_posteriors(make_documents([*texts, *EDGE_CASE_TEXTS]), model)
    )
    predicted = [model.domains[np.argmax(row["posteriors"])] for row in rows]
    assert np.mean([a == b for a, b in zip(predicted, LANGS)]) >= 0.99
    assert [sum(row["posteriors"]) for row in rows] == pytest.approx([1] * len(rows))
    assert [row["tokens"] for row in rows[3000:]] == [
        len((t or "").encode().split()) for t in EDGE_CASE_TEXTS
    ]


def test_resampled_corpus_matches_target_weights_regardless_of_partitioning(
    texts, model
):
    mixture = MixtureConfig({"ka": 0.3, "ol": 0.4, "ez": 0.3}, budget=0.9)
    docs_df = make_documents(texts, LANGS)
    sampled_rows = collect_by_id(resample_to_mixture(docs_df, model, mixture))
    token_counts = Counter(
        row["lang"] for row in sampled_rows for _ in row["text"].split()
    )
    budget = 0.9 * len(" ".join(texts).split())
    assert {lang: n / budget for lang, n in token_counts.items()} == pytest.approx(
        mixture.weights, abs=0.02
    )
    assert (
        collect_by_id(resample_to_mixture(docs_df.repartition(2), model, mixture))
        == sampled_rows
    )


def test_mixture_rates_query_downsamples_to_target_weights(spark, folders):
    rows = collect_by_id(mixture_rates(spark, folders["medium"]))
    assert len(rows) == Deliveries(spark, folders["medium"]).table("documents").count()
    expected_shares = Counter()
    budget = MIXTURE.budget * sum(row["tokens"] for row in rows)
    for row in rows:
        assert 0 <= row["rate"] <= 1 and row["copies"] in (0, 1)
        expected_shares[row["domain"]] += row["rate"] * row["tokens"] / budget
    assert dict(expected_shares) == pytest.approx(MIXTURE.weights, abs=0.02)
