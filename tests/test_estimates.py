"""Tests comparing sketch and sample estimates with exact results."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

from contractlake import WEATHER, Deliveries, validate
from contractlake.operators.cleaning import with_rule_violations
from contractlake.quality import diagnostics, sketches
from tests.samples import make_df, make_reading, collect_rows


def generate_readings(spark, num_rows: int, **column_exprs):
    """Generate raw weather rows, overriding constant defaults with SQL expressions over `id`."""
    values = make_reading() | {
        name: expr(expression) for name, expression in column_exprs.items()
    }
    string_columns = [
        lit(value).cast("string").alias(name) for name, value in values.items()
    ]
    return spark.range(num_rows).select(*string_columns)


def test_sketches_estimate_distinct_lots_and_keys_per_period(spark, lake):
    date_expr = "make_date(2024, if(id < 50000, 1, 2), 1)"
    raw_df = generate_readings(spark, 90_000, lote="id % 60000", fecha=date_expr)
    edge_cases_df = make_df(
        [
            make_reading(lote=None),
            make_reading(lote=""),
            make_reading(fecha="2019-12-31"),
        ]
    )
    sketch_table = sketches.store_monthly_sketches(
        lake, "weather", raw_df.union(edge_cases_df)
    )
    estimates = collect_rows(sketches.estimate_distinct_by_period(sketch_table.read()))
    exact_counts = [
        ("2024", 90_002, 60_000, 90_001),
        ("2024-01", 50_000, 50_000, 50_000),
        ("2024-02", 40_000, 40_000, 40_000),
        ("2024-03", 2, 0, 1),
        ("all", 90_002, 60_000, 90_001),
    ]
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.03) for row in exact_counts
    ]

    sketches.store_monthly_sketches(
        lake, "weather", raw_df.union(raw_df).repartition(3)
    )
    rerun_estimates = collect_rows(
        sketches.estimate_distinct_by_period(sketch_table.read())
    )
    assert [row[2:] for row in rerun_estimates] == [row[2:] for row in estimates]


def test_approximate_percentiles_are_within_rank_error_bound():
    rng = Random(3)
    values = sorted(round(rng.gauss(25, 20), 2) for _ in range(20_000))
    rows = [
        make_reading(temp_max=str(value)) for value in rng.sample(values, len(values))
    ]
    excluded_rows = [make_reading(temp_max=text) for text in (None, "NaN", "12,5")] + [
        make_reading(fecha="soon")
    ]
    report_df = sketches.seasonal_percentiles(make_df(rows + excluded_rows), WEATHER)
    percentiles = collect_rows(report_df.filter("measure = 'temp_max'").drop("measure"))
    assert [row[:3] for row in percentiles] == [
        (3, pct, 20_000) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for _, pct, count, value in percentiles:
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert any(abs(rank - count * pct / 100) <= count / 1000 for rank in ranks)


def test_sampled_error_rates_are_not_biased_by_row_position(spark):
    error_exprs = {
        "temp_max": "if(id < 30000, '', '1')",
        "temp_min": "if(id >= 240000, 'junk', '1')",
    }
    raw_df = generate_readings(spark, 300_000, **error_exprs)
    stats_by_column = {
        name: stats
        for name, *stats in collect_rows(
            diagnostics.estimate_error_rates(raw_df, WEATHER)
        )
    }
    assert stats_by_column["temp_max"] == pytest.approx([50_000, 10, 0], rel=0.05)
    assert stats_by_column["temp_min"] == pytest.approx([50_000, 0, 20], rel=0.05)


def test_small_table_is_not_sampled():
    raw_df = make_df(
        [
            make_reading(),
            make_reading(lote=None),
            make_reading(fecha="soon"),
            make_reading(fecha="1970-01-01"),
        ]
    )
    stats_by_column = {
        name: stats
        for name, *stats in collect_rows(
            diagnostics.estimate_error_rates(raw_df, WEATHER)
        )
    }
    assert stats_by_column["lote"] == [4, 25, 0] and stats_by_column["fecha"] == [
        4,
        0,
        25,
    ]


def test_violation_samples_are_distinct_and_independent_of_row_order(spark, folders):
    raw_df = Deliveries(spark, folders["odd"]).extract(WEATHER)
    violations_by_rule = {}
    for *row, reasons in collect_rows(
        with_rule_violations(raw_df, WEATHER).dropna(subset=["reasons"])
    ):
        for reason in reasons.split(","):
            violations_by_rule.setdefault(tuple(reason.split(":")), []).append(
                tuple(row)
            )
    failed_rules = collect_rows(
        validate(raw_df, WEATHER).filter("NOT passed"), "rule_name", "column_name"
    )
    assert set(violations_by_rule) == {*failed_rules, ("date_range", "fecha")}

    samples = collect_rows(diagnostics.sample_violations(raw_df, WEATHER))
    assert {sample[:2] for sample in samples} == set(violations_by_rule)
    for rule, rows in violations_by_rule.items():
        rule_samples = [sample for sample in samples if sample[:2] == rule]
        expected_count = min(5, len(set(rows)))
        assert [sample[2:4] for sample in rule_samples] == [
            (n + 1, len(rows)) for n in range(expected_count)
        ]
        assert (
            len({sample[4:] for sample in rule_samples} & set(rows)) == expected_count
        )

    rerun_samples = collect_rows(
        diagnostics.sample_violations(raw_df.union(raw_df).repartition(5), WEATHER)
    )
    assert [row[4:] for row in rerun_samples] == [row[4:] for row in samples]
