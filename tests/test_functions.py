"""Tests for column expressions: parsing, exact arithmetic, CSV text and time."""

import csv
import io
from collections.abc import Callable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql.functions import col

from contractlake import WEATHER
from contractlake.functions import clock, csv_text, exact, parsing
from contractlake.operators.enrich import summarize_weather
from tests.samples import timestamp_at, day, make_df, collect_rows


def evaluate(expression: Callable[..., Column], inputs: list, *dtypes: str) -> list:
    """Evaluate a column expression for each input. Use tuple inputs for multiple arguments."""
    rows = [
        (n, *(value if len(dtypes) > 1 else [value])) for n, value in enumerate(inputs)
    ]
    df = make_df(
        rows, "n int, " + ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
    )
    result_df = df.select("n", expression(*map(col, df.columns[1:])).alias("result"))
    return [value for _, value in collect_rows(result_df)]


def test_to_number_parses_only_decimal_strings():
    valid_cases = {"12": 12.0, " \t12.5\n": 12.5, "+.5": 0.5, "7.": 7.0, "-1E2": -100.0}
    invalid_inputs = [
        None,
        "",
        " ",
        "12,5",
        "1 000",
        "3 mm",
        "NaN",
        " nan ",
        "NA",
        "1_0",
        "١٢",
    ]
    actual = evaluate(parsing.to_number, [*valid_cases, *invalid_inputs], "string")
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_to_number_normalizes_negative_zero():
    assert str(evaluate(parsing.to_number, ["-0.0"], "string")) == "[0.0]"


@pytest.mark.parametrize(
    ("date_format", "leap_day", "refused"),
    [
        (
            "%Y-%m-%d",
            "2024-02-29",
            ["2023-02-29", "2024-2-29", "2024-02-29\n", "0000-01-01"],
        ),
        (
            "%Y-%m-%d",
            "2024-02-29",
            [" 2024-02-29", "2024-02-29T00", "2024-13-01", "2024", None],
        ),
        (
            "%d/%m/%Y",
            "29/02/2024",
            ["30/02/2024", "29/2/2024", "2024-02-29", "29/02/2024 x"],
        ),
        ("%Y%m%d", "20240229", ["2024229", "20240230"]),
        ("%d de %b '%y", "29 de Feb '24", ["29 de Fex '24"]),
        ("%Y-%m-%dT%H:%M", "2024-02-29T23:59", ["2024-02-29T24:30"]),
    ],
)
def test_parse_date_requires_valid_date_in_exact_format(date_format, leap_day, refused):
    actual = evaluate(
        lambda text: parsing.parse_date(text, date_format),
        [leap_day, *refused],
        "string",
    )
    assert actual == [date(2024, 2, 29), *[None] * len(refused)]


def test_ratios_round_half_away_from_zero_like_decimals():
    pairs = list(product(range(-205, 206, 3), [1, 3, 8, 40, 200]))
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    inputs = [*pairs, (1, 0), (1, -1), (None, 1)]
    actual = evaluate(lambda a, b: exact.rounded_ratio(a, b, 2), inputs, "long", "long")
    assert actual == [*expected, None, None, None]


def test_sums_have_no_floating_point_error():
    df = make_df([(0.1,)] * 30, "x double")
    assert collect_rows(df.agg(exact.exact_sum("x"), exact.exact_mean("x"))) == [
        (3.0, 0.1)
    ]


@pytest.mark.parametrize("large", [600_000.25, 1e13, -1e17, 1e300, float("inf")])
def test_aggregates_include_very_large_values(large):
    df = make_df(
        [(day(0), "A", x, x, x, x) for x in (large, 20.0)], WEATHER.typed_schema
    )
    total, mean = large + 20, (large + 20) / 2
    assert collect_rows(
        df.agg(exact.exact_sum("temp_max"), exact.exact_mean("temp_max"))
    ) == [(total, mean)]
    summary = collect_rows(summarize_weather(df), "total_precip_mm", "avg_temp_max")
    assert summary == [(600_020.3, 300_010.1) if large == 600_000.25 else (total, mean)]


def test_fixed_point_conversion_raises_on_overflow():
    with pytest.raises(PySparkException, match="too large"):
        evaluate(exact.in_units, [1e13], "double")


def test_weighted_mean_handles_weights_outside_fixed_point_range():
    rows = [
        ("huge", 10.0, 1e30),
        ("huge", 20.0, 3e30),
        ("tiny", 10.0, 1e-9),
        ("tiny", 20.0, 1e-9),
    ]
    grouped = make_df(rows, "name string, x double, w double").groupBy("name")
    means_df = grouped.agg(exact.rounded_weighted_mean("x", "w", 1))
    assert collect_rows(means_df) == [("huge", 17.5), ("tiny", 15.0)]


def test_percentages_round_half_to_even_and_limit_is_inclusive():
    fractions = [(1, 800), (3, 800), (0, 0)]
    assert evaluate(exact.rounded_percentage, fractions, "long", "long") == [
        0.12,
        0.38,
        None,
    ]
    counts = [(7, 100), (7001, 100_000), (0, 0)]
    actual = evaluate(
        lambda a, b: exact.exceeds_percentage(a, b, 7), counts, "long", "long"
    )
    assert actual == [False, True, False]


def test_split_fields_round_trips_csv_writer_output():
    records = [
        list(fields)
        for fields in product(["", " a ", "a,b", '"', 'a "b", c'], repeat=3)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(csv_text.split_fields, buffer.getvalue().splitlines(), "string")
        == records
    )


def test_split_fields_handles_very_long_quoted_field():
    field = 'x,""' * 50_000
    actual = evaluate(csv_text.split_fields, [f'a,"{field}",b'], "string")
    assert actual == [["a", field.replace('""', '"'), "b"]]


def test_split_lines_removes_only_bom_and_blank_lines():
    content = "\N{BYTE ORDER MARK}a\r\n  \n\n b \n\t\n"
    assert evaluate(csv_text.split_lines, [content], "string") == [["a", " b ", "\t"]]


def test_first_line_is_consistent_with_split_lines():
    tokens = ["", "\N{BYTE ORDER MARK}", " ", "\r", "\n", "a"]
    contents = sorted({"".join(parts) for parts in product(tokens, repeat=5)})
    lines_per_input = evaluate(csv_text.split_lines, contents, "string")
    expected = [lines[0] if lines else None for lines in lines_per_input]
    assert evaluate(csv_text.first_line, contents, "string") == expected


def test_day_boundaries_use_utc_regardless_of_session_time_zone():
    days = evaluate(
        clock.utc_day,
        [timestamp_at(-0.01), timestamp_at(0), timestamp_at(23.99)],
        "timestamp",
    )
    assert days == [date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 1)]
    assert evaluate(clock.utc_midnight, [date(2025, 3, 1)], "date") == [timestamp_at(0)]
