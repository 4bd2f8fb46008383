"""Tests for the batch jobs from raw CSV to gold, individually and as a full season run."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from contractlake import (
    WEATHER,
    Contract,
    Field,
    Lake,
    build_gold,
    clean_silver,
    ingest_bronze,
)
from contractlake.plans.corrections import merge_into_silver
from contractlake.plans.layers import (
    rebuild_gold,
    rebuild_silver,
    write_bronze,
    write_silver,
    malformed_records_table,
)
from contractlake.plans.staleness import audit_gold
from tests.samples import (
    WEATHER_HEADER,
    YIELD_HEADER,
    get_file_mtimes,
    make_df,
    make_harvest,
    make_message,
    make_reading,
    collect_rows,
    collect_values,
    write_raw,
)

HARVESTS = [
    "2024,007,trigo,4400,35.5,2024-01-10",
    "2024,007,trigo,,35.5,2024-01-10",
    '2024,"Sur, 2/3",maíz,9100,80,2024-05-02',
    "2024,bad date,soja,2900,20,2024-02-30",
    "2024,too high,soja,31000,20,2024-04-11",
    "2023,007,soja,2750,35.5,2023-04-20",
]
READINGS = [
    "2023-12-01,007,31.2,17,8.5,55",
    "2023-12-01,007,31.2,17,8.5,55",
    "2024-06-01,007,14.1,,3,80",
    "2024-06-02,007,14.1,2,3,180",
]
EXPECTED_GOLD_2024 = [
    (
        "2024",
        "007",
        "trigo",
        4400,
        35.5,
        date(2024, 1, 10),
        22.7,
        17,
        11.5,
        67.5,
        2,
        382.61,
    ),
    ("2024", "Sur, 2/3", "maíz", 9100, 80, date(2024, 5, 2), *[None] * 6),
]


def write_raw_files(lake: Lake, harvests=HARVESTS, readings=READINGS) -> None:
    write_raw(lake, lake.harvests.name, ",".join(lake.harvests.columns), *harvests)
    write_raw(lake, lake.weather.name, WEATHER_HEADER, *readings)


def get_season_file_mtimes(lake: Lake, season: str) -> list[dict]:
    tables = (lake.bronze("yield"), lake.silver("yield"), lake.gold())
    return [get_file_mtimes(table, f"campana={season}") for table in tables]


def test_quoted_newline_is_reported_as_malformed_unless_multiline(lake, caplog):
    write_raw(
        lake, "weather", WEATHER_HEADER, '2024-03-01,"Sur\n2",30,15,2,60', *READINGS
    )
    ingest_bronze(lake, "weather", "2024")
    malformed_records = collect_values(
        malformed_records_table(lake, "weather").read(), "record"
    )
    assert malformed_records == ['2",30,15,2,60', '2024-03-01,"Sur']
    assert "2 records have the wrong width" in caplog.text
    lake = replace(lake, weather=replace(WEATHER, multiline=True))
    assert ingest_bronze(lake, "weather", "2024").read().count() == 5
    assert malformed_records_table(lake, "weather").read().isEmpty()


def test_unterminated_quote_does_not_consume_next_line(lake):
    write_raw(lake, "weather", WEATHER_HEADER, '2024-03-01,"Sur, 2', *READINGS)
    lots = collect_values(ingest_bronze(lake, "weather", "2024").read(), "lote")
    assert lots == ["007"] * len(READINGS) + ["Sur, 2"]


def test_ingest_maps_columns_by_header_and_filters_on_exact_season(lake):
    header = "note,lote,campaña,cultivo,rinde_kg_ha,superficie_ha,fecha_cosecha"
    lines = [
        "late,007,2024,soja,1,2,x,surplus",
        ",B,2024",
        ",C,2024 ",
        ",D,02024",
        ",E,",
    ]
    write_raw(lake, "yield", f"\N{BYTE ORDER MARK}{header}", *lines)
    assert collect_rows(ingest_bronze(lake, "yield", "2024").read()) == [
        ("2024", "007", "soja", "1", "2", "x", "late"),
        ("2024", "B", None, None, None, None, None),
    ]


def test_ingest_accepts_header_with_trailing_comma(lake):
    write_raw(lake, "weather", f"{WEATHER_HEADER},", f"{READINGS[0]},")
    assert collect_values(
        ingest_bronze(lake, "weather", "2024").read(), "humedad_pct"
    ) == ["55"]


def test_ingest_without_season_column_overwrites_entire_bronze_table(lake):
    lake = replace(lake, weather=replace(WEATHER, null_values=("NA",)))
    for lines, expected_temps in (
        (READINGS[:1], ["31.2"]),
        (["x,A,NA,,,"], [None]),
        ([], []),
    ):
        write_raw(lake, "weather", WEATHER_HEADER, *lines)
        assert (
            collect_values(ingest_bronze(lake, "weather", "2024").read(), "temp_max")
            == expected_temps
        )


def test_dataset_without_contract_uses_inferred_schema_but_cannot_be_cleaned(lake):
    write_raw(
        lake,
        "soil",
        "campaña,ph,sampled_on",
        "2024,6.5,2024-01-02",
        "2023,7,2023-01-02",
    )
    assert collect_rows(ingest_bronze(lake, "soil", "2024").read()) == [
        (2024, 6.5, date(2024, 1, 2))
    ]
    with pytest.raises(ValueError, match="No contract"):
        clean_silver(lake, "soil", "2024")
    assert not Path(lake.root, "silver").exists()


def test_new_dataset_requires_only_a_contract(lake):
    soil_contract = Contract(
        "soil", (Field("lote"), Field("ph", "numeric")), unique_keys=("lote",)
    )
    lake = replace(lake, other_contracts=(soil_contract,))
    write_raw(lake, "soil", "lote,ph", "A,6.5", "A,acid", "B,7")
    ingest_bronze(lake, "soil", "2024")
    assert collect_rows(clean_silver(lake, "soil", "2024").read()) == [
        ("A", 6.5),
        ("B", 7),
    ]
    silver = merge_into_silver(
        lake, "soil", make_df([make_message(1, 0, {"lote": "A", "ph": "5"})])
    )
    assert collect_rows(silver.read(), "lote", "ph") == [("A", 5), ("B", 7)]


def test_jobs_reject_invalid_input_instead_of_treating_it_as_empty(lake):
    write_raw(lake, "yield", YIELD_HEADER.replace(",", ";"))
    with pytest.raises(ValueError, match="lack the declared columns"):
        ingest_bronze(lake, "yield", "2024")
    with pytest.raises(ValueError, match="as text"):
        ingest_bronze(lake, "yield", [2024])
    with pytest.raises(FileNotFoundError, match="has not been written"):
        build_gold(lake, "2024")


def test_lot_removed_from_source_remains_in_silver_until_rebuild(lake):
    write_silver(
        lake, "weather", make_df([make_reading(), make_reading(lote="withdrawn")])
    )
    write_bronze(lake, "weather", make_df([make_reading()]))
    assert collect_values(clean_silver(lake, "weather", "2024").read(), "lote") == [
        "A",
        "withdrawn",
    ]
    assert collect_values(rebuild_silver(lake, "weather").read(), "lote") == ["A"]


def test_audit_detects_stale_gold_rows_and_rebuild_clears_them(lake):
    initial_harvests = [
        make_harvest(campana="2022"),
        make_harvest(campana="2023", lote=None),
        make_harvest(),
    ]
    write_silver(lake, "yield", make_df(initial_harvests))
    write_silver(lake, "weather", make_df([make_reading()]))
    rebuild_gold(lake)
    silver = write_silver(lake, "yield", make_df([make_harvest(lote="new")]))
    silver.rewrite(silver.read().filter("campana > '2022'"))
    write_silver(lake, "weather", make_df([make_reading(precipitacion_mm="9")]))
    assert collect_rows(audit_gold(lake)) == [
        ("2022", 0, 0, 0, 1, False),
        ("2023", 1, 0, 0, 0, True),
        ("2024", 0, 1, 1, 0, False),
    ]
    rebuild_gold(lake)
    assert collect_rows(audit_gold(lake)) == [
        ("2023", 1, 0, 0, 0, True),
        ("2024", 2, 0, 0, 0, True),
    ]
