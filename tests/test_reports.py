"""Tests for the contract, file and data quality reports against hand-computed results."""

from datetime import date

import pytest

from tests.samples import (
    WEATHER_HEADER,
    YIELD_HEADER,
    make_arrow_table,
    day,
    make_harvest,
    make_message,
    make_reading_on_day,
    make_reading,
    collect_rows,
    make_upload,
)

VERSIONS_SCHEMA = (
    "contract_id bigint, dataset string, max_null_pct double, unique_keys array<string>, "
    "min_date date, max_date date, version_label string"
)
COLUMNS_SCHEMA = (
    "column_id bigint, contract_id bigint, column_name string, column_type string, "
    "is_nullable boolean, min_value double, max_value double, date_pattern string, "
    "allowed_values array<string>"
)


def make_registry(versions: list[tuple], columns: list[tuple]) -> dict:
    return {
        "contract_versions": make_arrow_table(versions, VERSIONS_SCHEMA),
        "contract_columns": make_arrow_table(columns, COLUMNS_SCHEMA),
    }


def test_stored_contract_validation_reports_violations_per_contract(ask):
    columns = [
        (10, 1, "lote", "string", False, None, None, None, ["A"]),
        (11, 1, "temp_max", "numeric", None, 0.0, 30.0),
        (12, 1, "fecha", "date", None, None, None, "%d/%m/%Y"),
        (13, 1, "Lote", "string", False),
        (20, 2, "lote", "string"),
        (21, 2, "temp_max", "string", None, 0.0, 1.0),
    ]
    rows = [
        ("01/03/2024", "A", "30"),
        ("1/3/2024", "a", "30.1"),
        (None, "", "x"),
        (None, None, "0"),
    ]
    result_df = ask(
        "stored_contract_validation",
        weather_extract=make_arrow_table(
            rows, "fecha string, lote string, temp_max string"
        ),
        **make_registry([(1, "weather"), (2, "weather"), (3, "Weather")], columns),
    )
    assert collect_rows(result_df) == [
        (1, 10, "lote", "invalid_values", "error", 1, False),
        (1, 10, "lote", "unexpected_nulls", "error", 2, False),
        (1, 11, "temp_max", "above_max", "error", 1, False),
        (1, 11, "temp_max", "invalid_type", "error", 1, False),
        (1, 12, "fecha", "invalid_date", "error", 1, False),
        (1, 13, "Lote", "missing_columns", "error", 1, False),
        (2, None, "fecha", "extra_columns", "warning", 1, True),
    ]


def test_stored_contract_quality_runs_only_configured_checks(ask):
    versions = [
        (1, "weather"),
        (2, "weather", 25.0, ["lote"], day(0), day(1)),
        (3, "weather", 50.0, ["lote", "station"], day(0), None),
        (4, "weather", 50.0, [], day(0), day(3)),
    ]
    rows = [
        make_reading_on_day(0, lote=""),
        make_reading_on_day(1, lote=None),
        make_reading_on_day(2, temp_max=None),
        make_reading_on_day(3, lote="B"),
    ]
    date_columns = [(n, n // 2, "fecha", "date") for n in range(2, 10)]
    assert collect_rows(
        ask(
            "stored_contract_quality",
            weather_extract=rows,
            **make_registry(versions, date_columns),
        )
    ) == [
        (1, None, False, None, None, True),
        (2, 1, False, 2, 2, False),
        (3, 0, True, None, None, False),
        (4, 0, False, None, 0, True),
    ]


def test_change_impact_compares_with_previous_version_of_same_dataset(ask):
    columns = [
        (1, 1, "rinde_kg_ha", "numeric", None, 0.0, 100.0),
        (2, 7, "rinde_kg_ha", "numeric", False, 50.0, 200.0),
        (3, 7, "lote", "string", False),
        (4, 7, "absent", "string", False),
    ]
    rows = [make_harvest(rinde_kg_ha=kg) for kg in ("10", "50", "150", "999")]
    result_df = ask(
        "contract_change_impact",
        yield_extract=[*rows, make_harvest(rinde_kg_ha=None, lote=None)],
        **make_registry([(1, "yield"), (4, "weather"), (7, "yield")], columns),
    )
    assert collect_rows(result_df) == [
        (1, None, 3, 2, None, None),
        (4, None, 0, 0, None, None),
        (7, 1, 2, 3, 2, 1),
    ]


def test_schema_inference_selects_first_type_matching_all_values(ask):
    content = f"a,a,,d,e,f,g\n-1,1, 2,2024-02-29,2023-02-29,{'9' * 19}\n+2,NaN\n\n007,,3,,,1,,extra"
    result_df = ask(
        "csv_schema_inference",
        csv_files=[make_upload(1, None, content), make_upload(2, "yield", " ")],
    )
    assert collect_rows(result_df) == [
        (1, 1, "a", 3, "integer"),
        (1, 2, "a", 2, "double"),
        (1, 3, None, 2, "double"),
        (1, 4, "d", 1, "date"),
        (1, 5, "e", 1, "string"),
        (1, 6, "f", 2, "double"),
        (1, 7, "g", 0, "string"),
    ]


def test_header_check_matches_exact_names_in_any_order(ask):
    files = [
        make_upload(
            1, "weather", f"\N{BYTE ORDER MARK} \r\nz,{WEATHER_HEADER},,lote,z,Z"
        ),
        make_upload(
            2,
            "weather",
            WEATHER_HEADER.replace("lote", "Lote").replace("fecha", "fecha "),
        ),
        make_upload(3, "yield", None),
        make_upload(4, "Yield", YIELD_HEADER),
    ]
    assert collect_rows(ask("csv_header_check", csv_files=files)) == [
        (1, "weather", None, "Z,z", True),
        (2, "weather", "fecha,lote", "Lote,fecha ", False),
        (
            3,
            "yield",
            "campana,cultivo,fecha_cosecha,lote,rinde_kg_ha,superficie_ha",
            None,
            False,
        ),
    ]


def test_duplicate_upload_references_earliest_with_same_content_and_dataset(ask):
    duplicate_files = [
        make_upload(1, "yield", "x", 5),
        make_upload(2, "yield", "x", 1),
        make_upload(3, "yield", "x", 1),
    ]
    other_files = [
        make_upload(4, "weather", "x"),
        make_upload(5, "yield", "x "),
        make_upload(6, None, ""),
        make_upload(7, None, ""),
    ]
    assert collect_rows(
        ask("csv_repeated_uploads", csv_files=duplicate_files + other_files)
    ) == [
        (1, "yield", 2, 3),
        (3, "yield", 2, 3),
    ]


def test_upload_reconciliation_includes_files_without_valid_records(ask):
    unchanged_line = "2024-03-01,A,30.0,15,2,60"
    new_line = "2024-03-02,A,30,15,2,60"
    lines = [
        WEATHER_HEADER,
        unchanged_line,
        unchanged_line,
        new_line,
        "2024-03-01,A,,15,2,60",
        "soon,A,30,15,2,60",
        "cut,off",
    ]
    files = [
        make_upload(1, "weather", "\n".join(lines)),
        make_upload(2, "yield", None),
        make_upload(3, "soil", "x"),
    ]
    assert collect_rows(
        ask(
            "csv_upload_reconciliation",
            csv_files=files,
            weather_extract=[make_reading()],
        )
    ) == [
        ("weather", 1, 1, 2, 1),
        ("yield", 2, 0, 0, 0),
    ]


def test_delivery_delay_is_measured_from_end_of_day_with_inclusive_sla(ask):
    arrivals = [
        (12, "2025-02-28"),
        (12.5, "2025-02-28"),
        (1, "2025-03-01"),
        (3, "2025-02-27"),
        (4, "x"),
    ]
    weather_messages = [
        make_message(n, hours, make_reading(fecha=event_date))
        for n, (hours, event_date) in enumerate(arrivals)
    ]
    yield_messages = [
        make_message(1, 24, make_harvest(fecha_cosecha="2025-02-28")),
        make_message(2, 0, make_harvest(fecha_cosecha="")),
    ]
    assert collect_rows(
        ask(
            "delivery_delay_sla",
            weather_feed=weather_messages * 2,
            yield_feed=yield_messages,
        )
    ) == [
        ("weather", date(2025, 3, 1), 5, 1, 2, 12.25, 27),
        ("yield", date(2025, 3, 1), 1, 1, 0, None, None),
        ("yield", date(2025, 3, 2), 1, 0, 0, 24, 24),
    ]


def test_cadence_compliance_classifies_due_periods_as_on_time_late_or_missed(ask):
    # From Saturday 00:00 until the deadline for Sunday the 9th, nine days and one week are due.
    arrivals = [
        (0, "A", "junk"),
        (36, "A", "2025-03-01"),
        (99, "A", "2025-03-01"),
        (60.01, "A", "2025-03-02"),
        (50, "", "2025-03-02"),
        (228, "B", "2025-03-03"),
        (100, "B", "2025-03-10"),
        (100, "C", "2025-02-28"),
    ]
    feed = [
        make_message(n, hours, make_reading(lote=lot, fecha=event_date))
        for n, (hours, lot, event_date) in enumerate(arrivals)
    ]
    assert collect_rows(ask("delivery_cadence_compliance", weather_feed=feed)) == [
        ("weather", "daily", None, 9, 2, 1, 6, False),
        ("weather", "daily", "A", 9, 1, 1, 7, False),
        ("weather", "daily", "B", 9, 0, 1, 8, False),
        ("weather", "daily", "C", 9, 0, 0, 9, False),
        ("weather", "weekly", None, 1, 1, 0, 0, True),
        ("weather", "weekly", "A", 1, 0, 0, 1, False),
        ("weather", "weekly", "B", 1, 1, 0, 0, True),
        ("weather", "weekly", "C", 1, 0, 0, 1, False),
        ("yield", "daily", None, 0, 0, 0, 0, True),
        ("yield", "weekly", None, 0, 0, 0, 0, True),
    ]


def test_layer_reconciliation_counts_each_row_in_first_matching_category(ask):
    harvests = [
        make_harvest(campana="", fecha_cosecha="x", rinde_kg_ha="-1"),
        make_harvest(fecha_cosecha=None, rinde_kg_ha="-1"),
        *[
            make_harvest(rinde_kg_ha=kg)
            for kg in ("NaN", "25001", "25000", "junk", None)
        ],
        make_harvest(campana="2023"),
    ]
    readings = [make_reading(lote=None), make_reading(lote="")]
    assert collect_rows(
        ask("layer_reconciliation", yield_extract=harvests, weather_extract=readings)
    ) == [
        ("weather", None, 2, 0, 0, 0, 1, 1),
        ("yield", "A", 8, 1, 1, 2, 2, 2),
    ]


def test_duplicate_key_report_detects_conflicts_by_numeric_value(ask):
    rows = [
        *[
            make_reading(lote="copies", temp_max=raw_value)
            for raw_value in ("12.0", " 12 ")
        ],
        *[
            make_reading(lote="gaps", temp_max=raw_value)
            for raw_value in ("12", "NaN", None)
        ],
        make_reading(lote="", fecha="x"),
        make_reading(lote=None, fecha="x", humedad_pct="999", temp_min="0"),
        make_reading(lote="single"),
    ]
    assert collect_rows(ask("duplicate_key_report", weather_extract=rows)) == [
        ("2024-03-01", "copies", 2, 1, None),
        ("2024-03-01", "gaps", 3, 2, None),
        ("x", None, 2, 2, "temp_min,humedad_pct"),
    ]


def test_invalid_value_inventory_counts_rows_and_lots_per_raw_value(ask):
    harvests = [
        make_harvest(lote=lot, cultivo="Soja") for lot in ("A", "A", "B", "", None)
    ]
    harvests += [
        make_harvest(rinde_kg_ha=kg)
        for kg in ("-1", "-1.0", "0", "25000", "25000.1", "", "NaN")
    ]
    readings = [
        make_reading(fecha=event_date)
        for event_date in ("2019-12-31", "2020-01-01", "2026-12-31", "2024-2-1")
    ]
    assert collect_rows(
        ask("invalid_value_inventory", yield_extract=harvests, weather_extract=readings)
    ) == [
        ("weather", "fecha", "2019-12-31", "date_range", 1, 1),
        ("weather", "fecha", "2024-2-1", "invalid_date", 1, 1),
        ("yield", "cultivo", "Soja", "invalid_values", 5, 2),
        ("yield", "rinde_kg_ha", "-1", "below_min", 1, 1),
        ("yield", "rinde_kg_ha", "-1.0", "below_min", 1, 1),
        ("yield", "rinde_kg_ha", "25000.1", "above_max", 1, 1),
        ("yield", "rinde_kg_ha", "NaN", "invalid_type", 1, 1),
    ]


def test_quality_scorecard_passes_station_at_exact_null_threshold(ask):
    rows = [
        make_reading_on_day(n, lote="ten", temp_min=None if n == 0 else "1")
        for n in range(10)
    ]
    rows += [
        make_reading_on_day(
            n, lote="eight", temp_min="1" if n else "", humedad_pct="1" if n else ""
        )
        for n in range(8)
    ]
    rows += [
        make_reading(lote=""),
        make_reading(lote=None, temp_max="x", temp_min="99"),
        make_reading_on_day(-2000, lote=""),
    ]
    assert collect_rows(ask("lot_quality_scorecard", weather_extract=rows)) == [
        (None, 3, 3, 2, 1, "lote", 100, False),
        ("eight", 8, 0, 0, 0, "temp_min", 12.5, False),
        ("ten", 10, 0, 0, 0, "temp_min", 10, True),
    ]


def test_column_profile_counts_exact_strings_and_numeric_values_in_any_column(ask):
    lots = ["b", "b", "B", "B", "007", " 2 ", "NaN", "ñ😀ñ😀", "", None]
    profile_df = ask(
        "column_profile", yield_extract=[make_harvest(lote=lot) for lot in lots]
    )
    assert profile_df.count() == 12
    assert collect_rows(profile_df.filter("column_name = 'lote'")) == [
        ("weather", "lote", 0, 0, 0, None, None, None, 0, None, None, None),
        ("yield", "lote", 10, 2, 6, "B", 2, 4, 2, 2, 7, 4.5),
    ]


def test_contract_draft_applies_thresholds_at_exact_boundaries(ask):
    columns = {
        "campana": ["2024"] * 89 + ["x"] * 11,
        "lote": ["A"] * 88 + [f"L{n}" for n in range(11)] + [None],
        "cultivo": ["soja"] * 85 + ["Maíz"] * 5 + ["a", "b"] * 4 + ["c"] * 2,
        "rinde_kg_ha": [str(n) for n in range(1, 101)],
        "superficie_ha": ["5"] * 98 + ["", None],
        "fecha_cosecha": ["2024-01-01"] * 90 + ["soon"] * 10,
    }
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    draft_df = ask("contract_draft_from_data", yield_extract=rows).filter(
        "dataset = 'yield'"
    )
    assert collect_rows(draft_df.drop("dataset")) == [
        ("campana", "string", False, None, None, "2024,x"),
        ("cultivo", "string", False, None, None, "Maíz,soja"),
        ("fecha_cosecha", "date", False, None, None, None),
        ("lote", "string", False, None, None, None),
        ("rinde_kg_ha", "numeric", False, 1, 99, None),
        ("superficie_ha", "numeric", True, 5, 5, None),
    ]


def test_lot_coverage_suggests_match_by_highest_row_count_then_lowest_code(ask):
    harvests = [make_harvest(lote=lot) for lot in ("ab ", "cd", "Ñ", "both")]
    readings = [
        make_reading(lote=lot)
        for lot in ("AB", "Ab", "CD", "Cd", "ñ", "both", "BOTH", None)
    ]
    result_df = ask(
        "lot_coverage",
        yield_extract=harvests,
        weather_extract=[*readings, make_reading_on_day(0, lote="Ab")],
    )
    assert collect_rows(result_df.filter("lote NOT IN ('AB', 'CD', 'Cd')")) == [
        ("Ab", 0, 2, "weather_only", "ab "),
        ("BOTH", 0, 1, "weather_only", "both"),
        ("ab ", 1, 0, "yield_only", "Ab"),
        ("both", 1, 1, "both", None),
        ("cd", 1, 0, "yield_only", "CD"),
        ("Ñ", 1, 0, "yield_only", None),
        ("ñ", 0, 1, "weather_only", None),
    ]


def test_yield_at_iqr_bound_is_not_an_outlier(ask):
    yield_by_lot = {
        "low": 69.9,
        "fence": 70,
        "a": 100,
        "b": 105,
        "c": 110,
        "d": 115,
        "e": 120,
        "f": 150,
    }
    rows = [
        make_harvest(lote=lot, rinde_kg_ha=str(kg))
        for lot, kg in (yield_by_lot | {None: 150.1}).items()
    ]
    rows += [
        make_harvest(lote=f"t{kg}", cultivo="trigo", rinde_kg_ha=str(kg))
        for kg in (0, 4, 8, 400)
    ]
    result_df = ask(
        "yield_outliers",
        yield_extract=[*rows, make_harvest(campana="2023", rinde_kg_ha="9999")],
    )
    assert collect_rows(result_df, "lote", "q1", "q3", "side") == [
        (None, 100, 120, "high"),
        ("low", 100, 120, "low"),
        ("t400", 3, 106, "high"),
    ]
