"""Mixing a corpus to target weights when a document belongs to each domain only with some chance.

A document with t tokens, posteriors p and rate r adds r * t * p to the domains' expected tokens.
Projected gradient descent finds the rates, between 0 and a maximum, whose totals are closest to the
targets in least squares. Each domain's error is weighted by one over the tokens that it has, which
makes a step of length 1 safe for any corpus.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    rint,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from contractlake.functions.columns import column, build_struct, unique_column_name
from contractlake.llm.batches import as_utf8_text
from contractlake.llm.domains import DomainModel, with_domain_posteriors
from contractlake.sources.scratch import staged

# Posteriors count to this many decimals, so that documents which agree in them are summed up front.
_DECIMALS = 3
_STEPS_SCHEMA = "array<struct<momentum double, gradient array<double>>>"


@dataclass(frozen=True)
class MixtureConfig:
    """What is wanted: the domains' `weights`, and `budget` times the corpus's tokens in all.

    No document is used more than `max_rate` times. A domain without a weight gets none, and the
    weight of a domain that the classifier does not know is shared out among the others.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if not all(
            0 <= x < np.inf
            for x in (*self.weights.values(), self.budget, self.max_rate)
        ):
            raise ValueError(
                "Weights, budget and maximum rate must be finite and not negative"
            )


@dataclass(frozen=True, eq=False)
class SamplingRates:
    """Fitted rates, kept as the gradient steps that lead to them: a vector per step.

    Replaying the steps gives any document's rate from its posteriors, so rates are never stored or
    joined. `expected` and `targets` are tokens by domain; they differ where a target is out of
    reach.
    """

    start: float
    max_rate: float
    steps: Sequence[tuple[float, np.ndarray]] = ()
    expected: Mapping[str, float] = field(default_factory=dict)
    targets: Mapping[str, float] = field(default_factory=dict)

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = before = np.full(len(posteriors), self.start)
        for momentum, gradient in self.steps:
            ahead = rates + momentum * (rates - before)
            before = rates
            rates = np.clip(ahead - posteriors @ gradient, 0, self.max_rate)
        return rates

    def column(self, posteriors: Column) -> Column:
        """`of` as an expression, which spares a second Python worker beside the classifier's."""

        def advance(state: Column, step: Column) -> Column:
            ahead = state.rate + step.momentum * (state.rate - state.before)
            slope = aggregate(zip_with(posteriors, step.gradient, mul), lit(0.0), add)
            rate = least(greatest(ahead - slope, lit(0.0)), lit(self.max_rate))
            return build_struct(before=state.rate, rate=rate)

        listed = [
            {"momentum": m, "gradient": gradient.tolist()} for m, gradient in self.steps
        ]
        steps = from_json(lit(json.dumps(listed)), _STEPS_SCHEMA)
        start = float(self.start)
        return aggregate(steps, build_struct(before=start, rate=start), advance).rate


def fit_sampling_rates(
    scored: DataFrame,
    domains: Sequence[str],
    mixture: MixtureConfig,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> SamplingRates:
    """Fit rates to all rows of `tokens` and `posteriors`, by accelerated projected gradient.

    A step is one aggregation, and only its total per domain leaves the executors. It stops once a
    step moves no total by more than `tolerance` of the corpus. Without tokens, or without a weight
    for any of the `domains`, there is nothing to match and every rate is the budget.
    """
    rates = SamplingRates(min(mixture.budget, mixture.max_rate), mixture.max_rate)
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains], float)
    if not weights.any():
        return rates
    alike = scored.groupBy(_rounded_posteriors().alias("posteriors")).agg(
        F.sum("tokens").alias("tokens")
    )
    with staged(alike.dropna()) as profiles:
        supply = _expected_tokens(profiles, SamplingRates(1.0, 1.0), len(domains))
        targets = mixture.budget * supply.sum() * weights / weights.sum()
        totals = before = rates.start * supply
        streak = 0

        def gradient(totals: np.ndarray) -> np.ndarray:
            return np.divide(
                totals - targets, supply, np.zeros(len(supply)), where=supply > 0
            )

        for _ in range(max_steps):
            momentum = streak / (streak + 3)
            step = (momentum, gradient(totals + momentum * (totals - before)))
            rates = replace(rates, steps=[*rates.steps, step])
            before, totals = totals, _expected_tokens(profiles, rates, len(domains))
            if np.abs(totals - before).max() <= tolerance * supply.sum():
                break
            # Momentum starts anew when it has carried the totals uphill.
            streak = 0 if gradient(totals) @ (totals - before) > 0 else streak + 1
    expected, wanted = (
        dict(zip(domains, tokens.tolist())) for tokens in (totals, targets)
    )
    return replace(rates, expected=expected, targets=wanted)


def with_sampling_rates(
    scored: DataFrame, rates: SamplingRates, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `rate`, and `copies`: the rate rounded up or down by a hash of the key, right on average.

    The same key and seed always draw alike, null and repeated keys included.
    """
    draw = (
        shiftrightunsigned(xxhash64(lit(seed), column(key).cast("string")), 11)
        / 2.0**53
    )
    rounded = unique_column_name(scored, "rounded")
    rate = F.round(rates.column(col(rounded)), 9)
    rated = (
        scored.withColumn(rounded, _rounded_posteriors())
        .withColumn("rate", rate)
        .drop(rounded)
    )
    return rated.withColumn("copies", ceil(col("rate") - draw).cast("int"))


def resample_to_mixture(
    rows: DataFrame,
    model: DomainModel,
    mixture: MixtureConfig,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Each row as often as its fitted rate says, with all its columns as they were.

    A null or empty text adds no tokens, and is drawn at the rate of its posteriors like any other.
    Repeated rows each count and share their fate. No rows give no rows. Texts are classified twice,
    for the fit and for the draw, which is cheaper than storing or shuffling them.
    """
    whole = unique_column_name(rows, "row")
    packed = rows.select(struct("*"), column(key), as_utf8_text(text)).toDF(
        whole, "key", "text"
    )
    scored = with_domain_posteriors(packed, model)
    drawn = with_sampling_rates(
        scored, fit_sampling_rates(scored, model.domains, mixture), "key", seed
    )
    return drawn.select(whole, explode(array_repeat(lit(0), "copies"))).select(
        f"{whole}.*"
    )


def _rounded_posteriors() -> Column:
    return transform(
        "posteriors", lambda chance: rint(chance * 10**_DECIMALS) / 10**_DECIMALS
    )


def _expected_tokens(
    profiles: DataFrame, rates: SamplingRates, domains: int
) -> np.ndarray:
    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(domains)
        for batch in batches:
            posteriors = batch["posteriors"].flatten().to_numpy().reshape(-1, domains)
            totals += (rates.of(posteriors) * batch["tokens"].to_numpy()) @ posteriors
        yield pa.record_batch({"totals": [totals]})

    parts = profiles.mapInArrow(partial_sums, "totals array<double>")
    sums = parts.agg(
        *[F.sum(col("totals")[domain]) for domain in range(domains)]
    ).first()
    return np.array([total or 0.0 for total in sums])
