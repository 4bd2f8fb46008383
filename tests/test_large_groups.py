"""Tests comparing operators that split large groups across tasks with reference implementations."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from contractlake.agronomy.growing_period import find_longest_dry_spells
from contractlake.operators import skew
from contractlake.operators.history import build_revision_history, range_partition_log
from contractlake.operators.ranking import (
    discrete_percentile,
    interpolated_quantile,
    compute_cumulative_counts,
)
from contractlake.operators.skew import LOAD_COLUMN, join_salted
from contractlake.operators.temporal import (
    as_of_join,
    join_lookback_window,
    sum_lookback_window,
)
from contractlake.session import settings
from contractlake.sources.partitions import in_partitions
from tests.samples import timestamp_at, day, make_df, collect_rows, collect_values

LOG_SCHEMA = "key string, figure int, received_at timestamp, message_id bigint"


def test_quantiles_are_exact_for_any_magnitude_and_sign():
    rng = Random(1)
    groups = {
        None: [5.0],
        "close": [1000 + rng.random() / 10 for _ in range(50)],
        "ties": [float(rng.randint(-2, 2)) for _ in range(101)],
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 99) for _ in range(200)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    grouped_counts = compute_cumulative_counts(
        make_df(rows, "name string, x double"), ["name"], "x"
    ).groupBy("name")
    actual = collect_rows(
        grouped_counts.agg(
            interpolated_quantile("x", 0.25), discrete_percentile("x", 99)
        )
    )
    assert actual == [
        (
            name,
            pytest.approx(np.quantile(x, 0.25)),
            np.percentile(x, 99, method="inverted_cdf"),
        )
        for name, x in groups.items()
    ]


@pytest.mark.parametrize("slice_size", [1, 3, 1000])
def test_revision_history_is_independent_of_partition_boundaries(slice_size):
    rng, log_rows, expected = Random(2), [], []
    for key, num_messages in ((None, 5), ("hot", 120), ("single", 0)):
        entries = [(key, 1, None, None)]
        entries += [
            (key, rng.choice([1, 1, 1, 2, None]), timestamp_at(n // 2), n)
            for n in range(num_messages)
        ]
        log_rows += entries
        changes = [next(run) for _, run in groupby(entries, key=lambda entry: entry[1])]
        end_times = [change[2] for change in changes[1:]] + [None]
        expected += [
            (key, change[1], n + 1, change[2], end_time)
            for n, (change, end_time) in enumerate(zip(changes, end_times))
        ]
    partitioned_df = make_df(
        [(*entry, n // slice_size) for n, entry in enumerate(log_rows)],
        f"{LOG_SCHEMA}, slice int",
    )
    actual = collect_rows(build_revision_history(partitioned_df, ["key"], ["figure"]))
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_range_partitioning_distributes_hot_key_across_all_partitions(spark):
    log_df = make_df([("hot", n, timestamp_at(n), n) for n in range(800)], LOG_SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = collect_rows(
            range_partition_log(log_df, ["key"]).groupBy("slice").count(), "count"
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < (200,)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_keys", [1, 100])
def test_salted_join_matches_unsalted_join_for_any_load_estimate(
    monkeypatch, how, hot_keys
):
    monkeypatch.setattr(skew, "_HOT_KEYS", hot_keys)
    keys = [(a, b) for a in (None, "hot", "warm", "cold", "stray") for b in (None, 1)]
    left_df = make_df(
        [(*key, "own") for key in keys * 20], "a string, b int, _salt_0 string"
    )
    load_by_key = {None: 70, "hot": 10_000, "warm": 20, "cold": None, "unused": 0}
    right_df = make_df(
        [(a, 1, str(a), load) for a, load in load_by_key.items()],
        f"a string, b int, value string, {LOAD_COLUMN} long",
    )
    salted_df = join_salted(
        left_df.repartition(7), right_df, ["a", "b"], how, per_task=5
    )
    unsalted_df = left_df.join(right_df.drop(LOAD_COLUMN), ["a", "b"], how)
    assert salted_df.columns == unsalted_df.columns and collect_rows(
        salted_df
    ) == collect_rows(unsalted_df)


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_reduces_hot_key_skew_without_aqe(spark, hot):
    key = when(col("id") % 3 == 0, lit(hot)).otherwise(col("id") + 100)
    skewed_df = spark.range(0, 30_000, 1, 20).select(key.alias("key"))
    key_counts_df = skewed_df.groupBy("key").agg(
        count("*").alias(LOAD_COLUMN), count("*").alias("size")
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
    }

    def get_partition_sizes(joined_df: DataFrame) -> list[int]:
        sizes_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.max("size")
        )
        return collect_values(sizes_df, "n")

    with settings(spark, shuffle_join_conf):
        unsalted_sizes = get_partition_sizes(
            skewed_df.join(key_counts_df, "key", "left")
        )
        salted_sizes = get_partition_sizes(
            join_salted(skewed_df, key_counts_df, ["key"], "left", per_task=500)
        )
    assert sum(salted_sizes) == sum(unsalted_sizes) and max(
        unsalted_sizes
    ) > 10_000 > 3 * max(salted_sizes)


def test_lookback_windows_and_as_of_join_match_reference_results():
    events = [
        (lot, day(n)) for lot in (None, "A", "B") for n in (-9, -1, 0, 0, 6, 7, 13, 40)
    ]
    series = [(lot, day(n)) for lot in (None, "A") for n in range(-3, 15) if n % 4]
    join_args = (
        make_df(events, "lot string, cut date"),
        "cut",
        make_df(series, "lot string, on date"),
    )
    series_dates = [series_date for lot, series_date in series if lot == "A"]

    expected_pairs = {
        (cutoff, series_date)
        for _, cutoff in events
        for series_date in series_dates
        if 1 <= (cutoff - series_date).days <= 7
    }
    assert collect_rows(
        join_lookback_window(*join_args, "on", "lot", 7), "cut", "on"
    ) == sorted(expected_pairs)
    totals_df = sum_lookback_window(*join_args, "on", "lot", 7, {"days": lit(1)})
    cutoffs = sorted({cutoff for _, cutoff in events})
    expected_counts = [
        ("A", cutoff, sum(pair_cutoff == cutoff for pair_cutoff, _ in expected_pairs))
        for cutoff in cutoffs
    ]
    assert collect_rows(totals_df) == expected_counts + [
        ("B", cutoff, 0) for cutoff in cutoffs
    ]

    expected_as_of = [
        (
            lot,
            cutoff,
            max(
                (
                    series_date
                    for series_date in series_dates
                    if lot == "A" and series_date <= cutoff
                ),
                default=None,
            ),
        )
        for lot, cutoff in events
    ]
    assert collect_rows(as_of_join(*join_args, "on", "lot")) == expected_as_of


def test_dry_spells_are_bounded_by_growing_period_rain_and_missing_days():
    precip_by_lot = {
        "all dry": {n: 0.0 for n in range(-5, 125)},
        "broken": {n: 0.9 for n in range(50, 71) if n != 60} | {71: None, 72: 0.0},
        "middle": {n: 0.0 if 55 <= n < 65 else 1.0 for n in range(120)},
        "unobserved": {120: 0.0},
        "wet": {3: 1.0},
    }
    harvests = [("2024", lot, day(120)) for lot in precip_by_lot]
    weather = [
        (lot, day(n), precip_mm)
        for lot, precip_by_day in precip_by_lot.items()
        for n, precip_mm in precip_by_day.items()
    ]
    dry_spells_df = find_longest_dry_spells(
        make_df(harvests, "campana string, lote string, fecha_cosecha date"),
        make_df(weather, "lote string, fecha date, precipitacion_mm double"),
    )
    assert collect_rows(
        dry_spells_df, "lote", "observed_days", "longest_dry_days", "spell_start"
    ) == [
        ("all dry", 120, 120, day(0)),
        ("broken", 21, 10, day(50)),
        ("middle", 120, 10, day(55)),
        ("unobserved", 0, None, None),
        ("wet", 1, 0, None),
    ]


def test_partition_filter_is_exact_for_large_partition_lists():
    df = make_df(
        [(None, "x"), ("x", None), ("x", "'/"), ("x/", "'")], "a string, b string"
    )
    predicate = in_partitions(
        ["a", "b"], [("x", None), ("x", "'/"), *[("y", str(n)) for n in range(25_000)]]
    )
    assert collect_rows(df.filter(predicate)) == [("x", None), ("x", "'/")]
    assert collect_rows(df.filter(~predicate)) == [(None, "x"), ("x/", "'")]
