"""Tests for validation and data quality checks."""

import json
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from contractlake import (
    WEATHER,
    YIELD,
    explain_failures,
    validate,
)
from contractlake.quality.diagnostics import invalid_values
from contractlake.quality.repairs import propose_repairs
from contractlake.quality.timeliness import freshness
from tests.samples import (
    make_df,
    make_harvest,
    make_reading,
    collect_rows,
    collect_values,
)


def summarize_report(report_df: DataFrame) -> tuple[bool, dict[str, int]]:
    """Return whether the dataset is valid and the violation count for each failed rule."""
    rows = collect_rows(
        report_df, "rule_name", "column_name", "violations", "passed", "dataset_valid"
    )
    [is_valid] = {row[-1] for row in rows}
    return is_valid, {
        f"{rule}:{column}": count
        for rule, column, count, passed, _ in rows
        if not passed
    }


def test_counts_violations_per_rule():
    rows = [
        make_harvest(
            campana=None, cultivo="maiz", rinde_kg_ha="NaN", fecha_cosecha="2024-13-01"
        ),
        make_harvest(
            campana="", cultivo="Soja", rinde_kg_ha="25001", superficie_ha="-0.5"
        ),
        make_harvest(cultivo=None, rinde_kg_ha=None, superficie_ha="12,5"),
    ]
    assert summarize_report(validate(make_df(rows), YIELD)) == (
        False,
        {
            "unexpected_nulls:campana": 2,
            "unexpected_nulls:cultivo": 1,
            "invalid_values:cultivo": 2,
            "invalid_type:rinde_kg_ha": 1,
            "above_max:rinde_kg_ha": 1,
            "invalid_type:superficie_ha": 1,
            "below_min:superficie_ha": 1,
            "invalid_date:fecha_cosecha": 1,
        },
    )


def test_missing_columns_fail_validation_and_skip_their_other_rules():
    report_df = validate(make_df([{"campana": "2024", "lote": "A"}]), YIELD)
    assert summarize_report(report_df) == (False, {"missing_columns:*": 4})
    assert set(collect_values(report_df, "column_name")) == {"*", "campana", "lote"}


def test_extra_columns_are_only_a_warning():
    report_df = validate(make_df([make_reading(wind="12")]), WEATHER)
    assert summarize_report(report_df) == (True, {"extra_columns:*": 1})


def test_explain_failures_lists_most_frequent_invalid_values():
    rows = [make_harvest(cultivo=crop) for crop in ("maiz", "sorgo", "sorgo", "Soja")]
    failures = collect_rows(
        explain_failures(make_df(rows).drop("lote"), YIELD, examples=2)
    )
    crop_expectation = "one of cebada, girasol, maíz, soja, trigo"
    assert [(*failure[:-1], json.loads(failure[-1])) for failure in failures] == [
        ("invalid_values", "cultivo", "error", 4, crop_expectation, ["sorgo", "Soja"]),
        ("missing_columns", "*", "error", 1, "the declared columns", ["lote"]),
    ]


def test_repairs_convert_only_declared_units_and_fix_single_character_crop_typos():
    rows = [
        make_harvest(rinde_kg_ha=text)
        for text in ("3.2 t/ha", "35,5qq/ha", "40 bu/ac", "26 t/ha")
    ]
    rows += [
        make_harvest(superficie_ha="10 ac", cultivo="sojaa"),
        make_harvest(superficie_ha="0 ha", cultivo="Trgo"),
    ]
    assert collect_rows(
        propose_repairs(make_df(rows), YIELD), "bad_value", "proposed_value"
    ) == [
        ("0 ha", "0"),
        ("10 ac", "4.04686"),
        ("3.2 t/ha", "3200"),
        ("35,5qq/ha", "3550"),
        ("Trgo", "trigo"),
        ("sojaa", "soja"),
    ]


def test_weekly_freshness_deadline_is_end_of_following_week():
    df = make_df(
        [
            make_reading(lote="Sunday", fecha="2025-02-16"),
            make_reading(lote="Monday", fecha="2025-02-17"),
        ]
    )
    weekly_contract = replace(WEATHER, freshness="weekly")
    report_df = freshness(
        df, weekly_contract, datetime(2025, 2, 24, 13), also_by="lote"
    )
    assert collect_rows(report_df, "lote", "delay_hours", "passed") == [
        (None, 0, True),
        ("Monday", 0, True),
        ("Sunday", 13, False),
    ]


def test_proposes_only_unambiguous_and_valid_repairs():
    rows = [
        *[
            make_harvest(rinde_kg_ha=text)
            for text in ("12,5", "12,5", "7 kg/ha", "1,200", "-3,5", "NA")
        ],
        *[
            make_harvest(fecha_cosecha=text)
            for text in ("2024-3-5 10:00", "13/03/2024", "2024-02-30")
        ],
        *[make_harvest(cultivo=text) for text in (" MAIZ", "sorgo")],
    ]
    assert collect_rows(propose_repairs(make_df(rows), YIELD)) == [
        ("cultivo", " MAIZ", 1, "spelling", "maíz"),
        ("fecha_cosecha", "13/03/2024", 1, "day_first", "2024-03-13"),
        ("fecha_cosecha", "2024-3-5 10:00", 1, "year_first", "2024-03-05"),
        ("rinde_kg_ha", "12,5", 2, "decimal_comma", "12.5"),
        ("rinde_kg_ha", "7 kg/ha", 1, "unit", "7"),
    ]


def test_freshness_ignores_future_dates_and_fails_when_no_dates_remain():
    latest_date_by_lot = {
        "on time": "2025-02-27",
        "late": "2025-02-26",
        "future": "2099-01-01",
    }
    df = make_df(
        [
            make_reading(lote=lot, fecha=value)
            for lot, value in latest_date_by_lot.items()
        ]
    )
    assert collect_rows(
        freshness(df, WEATHER, datetime(2025, 3, 1, 12), also_by="lote")
    ) == [
        (None, date(2025, 2, 27), 12, True),
        ("future", None, None, False),
        ("late", date(2025, 2, 26), 36, False),
        ("on time", date(2025, 2, 27), 12, True),
    ]
