"""Tests for type casting, filtering, deduplication and enrichment."""

from datetime import date
from itertools import permutations

from contractlake import WEATHER, YIELD, Deliveries, clean
from contractlake.operators.cleaning import (
    get_latest_per_key,
    with_rule_violations,
    with_drop_reason,
)
from contractlake.operators.enrich import WEATHER_FIELDS, build_gold_rows
from tests.samples import (
    day,
    make_df,
    make_harvest,
    make_message,
    make_reading,
    collect_rows,
    collect_values,
)


def test_clean_casts_types_and_preserves_undeclared_columns():
    raw_df = make_df(
        [
            make_harvest(
                lote=" a ", rinde_kg_ha=" 3e3 ", superficie_ha="12,5", note="late"
            )
        ]
    )
    expected_row = ("2024", " a ", "soja", 3000.0, None, date(2024, 3, 15), "late")
    assert collect_rows(clean(raw_df, YIELD)) == [expected_row]


def test_clean_drops_harvests_only_for_missing_season_invalid_date_or_out_of_bounds_yield():
    retained_rows = [
        make_harvest(lote="lowest", rinde_kg_ha="0"),
        make_harvest(lote="highest", rinde_kg_ha="25000"),
        make_harvest(lote="junk yield", rinde_kg_ha="s/d"),
        make_harvest(lote="lesser faults", cultivo="weeds", superficie_ha="-1"),
        make_harvest(lote="long ago", fecha_cosecha="1970-01-01", superficie_ha="NaN"),
    ]
    dropped_rows = [
        *[
            make_harvest(rinde_kg_ha=value)
            for value in ("-0.1", "25000.1", "NaN", " nan ")
        ],
        *[
            make_harvest(fecha_cosecha=value)
            for value in (None, "", "2024-13-01", "2024-3-5")
        ],
        *[make_harvest(campana=value) for value in (None, "")],
    ]
    lots = collect_values(clean(make_df(retained_rows + dropped_rows), YIELD), "lote")
    assert lots == sorted(row["lote"] for row in retained_rows)


def test_deduplication_keeps_most_complete_then_lowest_valid_row_regardless_of_order():
    duplicates = [
        {"temp_max": "1", "temp_min": "junk"},
        {"temp_max": "2", "humedad_pct": "101"},
        {"temp_max": "9"},
        {"temp_max": "10"},
    ]
    orderings = enumerate(permutations(duplicates))
    raw_df = make_df(
        [
            make_reading(lote=str(n), **overrides)
            for n, ordering in orderings
            for overrides in ordering
        ]
    )
    assert collect_values(clean(raw_df, WEATHER), "temp_max") == [9.0] * 24


def test_deduplication_treats_null_lots_as_one_key_and_sorts_nulls_last():
    raw_df = make_df(
        [make_reading(lote=None, temp_max=None), make_reading(lote="", temp_min=None)]
    )
    assert collect_rows(clean(raw_df, WEATHER), "lote", "temp_max", "temp_min") == [
        (None, 30.0, None)
    ]


def test_clean_drops_rows_with_numeric_nan():
    rows = [
        (day(0), "A", float("nan"), 1.0, 1.0, 1.0),
        (day(0), "B", None, 1.0, 1.0, 1.0),
    ]
    assert collect_values(
        clean(make_df(rows, WEATHER.typed_schema), WEATHER), "lote"
    ) == ["B"]


def test_clean_casts_inferred_types_to_contract_schema():
    dtypes = ["int", "int", "string", "int", "double", "date"]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(YIELD.columns, dtypes))
    inferred_df = make_df([(2024, 15, "soja", 3000, 10.5, day(0))], schema)
    assert clean(inferred_df, YIELD).schema == YIELD.typed_schema


def test_clean_is_idempotent_and_unaffected_by_duplicate_input(spark, folders):
    raw_df = Deliveries(spark, folders["odd"]).extract(WEATHER)
    expected = collect_rows(clean(raw_df, WEATHER))
    assert collect_rows(clean(clean(raw_df, WEATHER), WEATHER)) == expected
    assert collect_rows(clean(raw_df.union(raw_df).repartition(7), WEATHER)) == expected


def test_latest_per_key_orders_by_timestamp_then_message_id():
    messages_df = make_df(
        [
            make_message(9, 1, make_reading()),
            make_message(2, 5, make_reading()),
            make_message(3, 5, make_reading()),
        ]
    )
    assert collect_values(
        get_latest_per_key(messages_df, WEATHER.unique_keys), "message_id"
    ) == [3]


def test_drop_reason_reports_first_failed_check():
    rows = [
        make_reading(),
        make_reading(fecha="", temp_max="99"),
        make_reading(temp_min="NaN", humedad_pct="-1"),
    ]
    assert collect_rows(
        with_drop_reason(make_df(rows), WEATHER), "failed_column", "reason"
    ) == [
        (None, None),
        ("fecha", "missing_date"),
        ("temp_min", "out_of_bounds"),
    ]


def test_invalid_row_lists_all_rule_violations():
    invalid_row = make_harvest(
        lote="", cultivo="Soja", rinde_kg_ha="1e5", fecha_cosecha="2019-12-31"
    )
    assert collect_values(
        with_rule_violations(make_df([make_harvest(), invalid_row]), YIELD), "reasons"
    ) == [
        None,
        "above_max:rinde_kg_ha,date_range:fecha_cosecha,invalid_values:cultivo,"
        "unexpected_nulls:lote",
    ]


def test_gold_rounds_exact_decimals_and_divides_only_by_positive_rounded_total():
    lots = [None, "drizzle", "halves", "no measures", "no weather"]
    harvests_df = make_df([make_harvest(lote=lot, rinde_kg_ha="2.01") for lot in lots])
    weather = [
        (day(0), None, 1.0, 1.0, 1.0, 1.0),
        (day(0), "drizzle", 1.0, 1.0, 0.04, 1.0),
        (day(0), "halves", 1.1, -1.1, 1.0, 0.25),
        (day(900), "halves", 1.2, -1.2, 0.95, None),
        (day(0), "no measures", None, None, None, None),
        (day(0), "no harvest", 1.0, 1.0, 1.0, 1.0),
    ]
    gold_df = build_gold_rows(
        clean(harvests_df, YIELD), make_df(weather, WEATHER.typed_schema)
    )
    assert collect_rows(gold_df, "lote", *[field.name for field in WEATHER_FIELDS]) == [
        (None, None, None, None, None, None, None),
        ("drizzle", 1.0, 1.0, 0.0, 1.0, 1, None),
        ("halves", 1.2, -1.2, 2.0, 0.3, 2, 1.01),
        ("no measures", None, None, None, None, 1, None),
        ("no weather", None, None, None, None, None, None),
    ]
