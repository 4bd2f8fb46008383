"""Tests for merging mistyped lot codes into their canonical codes in a populated lake."""

import pytest

from contractlake import Lake, build_gold, merge_lot_codes
from contractlake.plans.layers import write_silver
from tests.faults import InjectedFailure, stop_while_writing
from tests.samples import (
    day,
    get_file_mtimes,
    make_df,
    make_harvest,
    make_reading_on_day,
    collect_rows,
    collect_values,
)

EXPECTED_GOLD = [
    ("2023", "A", 3000, 3),
    ("2024", None, 3000, None),
    ("2024", "A", 100, 3),
    ("2024", "B", 3000, 2),
    ("2024", "other", 3000, 2),
    ("2024", "Ñ", 3000, None),
]


def populate_lake(lake: Lake) -> None:
    harvests = [make_harvest(lote=lot) for lot in (None, "A", "b", "other", "Ñ")]
    harvests += [
        make_harvest(lote="a ", rinde_kg_ha="100"),
        make_harvest(lote=" a", campana="2023"),
    ]
    write_silver(lake, "yield", make_df([*harvests, make_harvest(campana="2022")]))
    weather = [
        make_reading_on_day(0),
        make_reading_on_day(0, lote="a", temp_max=None),
        make_reading_on_day(40, lote="a", precipitacion_mm="1"),
    ]
    weather += [
        make_reading_on_day(0, lote="B"),
        make_reading_on_day(0, lote="ñ"),
        make_reading_on_day(70, lote="other"),
    ]
    write_silver(
        lake, "weather", make_df([*weather, make_reading_on_day(0, lote=None)])
    )
    build_gold(lake, ["2023", "2024"])


def assert_merged(lake: Lake) -> None:
    assert (
        collect_rows(
            lake.gold().read(), "campana", "lote", "rinde_kg_ha", "total_precip_mm"
        )
        == EXPECTED_GOLD
    )
    assert collect_values(lake.silver("yield").read(), "lote") == [
        None,
        "A",
        "A",
        "A",
        "B",
        "other",
        "Ñ",
    ]
    readings = collect_rows(
        lake.silver("weather").read().filter("upper(lote) = 'A'"),
        "lote",
        "fecha",
        "temp_max",
    )
    assert readings == [("A", day(0), 30), ("A", day(40), 30)]


def test_merge_uses_most_frequent_spelling_and_skips_unaffected_partitions(any_lake):
    populate_lake(any_lake)
    weather_table = any_lake.silver("weather")
    unaffected_partition = (
        "lote=other" if any_lake.lot_folders else "fecha_month=2024-03"
    )
    mtimes_before_merge = get_file_mtimes(weather_table, unaffected_partition)
    assert collect_rows(merge_lot_codes(any_lake)) == [
        (" a", "A"),
        ("a", "A"),
        ("a ", "A"),
        ("b", "B"),
    ]
    assert_merged(any_lake)
    assert (
        mtimes_before_merge
        and get_file_mtimes(weather_table, unaffected_partition) == mtimes_before_merge
    )

    mtimes_after_merge = get_file_mtimes(weather_table), get_file_mtimes(
        any_lake.gold()
    )
    assert merge_lot_codes(any_lake).isEmpty()
    assert (
        get_file_mtimes(weather_table),
        get_file_mtimes(any_lake.gold()),
    ) == mtimes_after_merge


@pytest.mark.parametrize(
    "table", ["gold yield_weather", "silver yield", "silver weather"]
)
def test_rerun_completes_interrupted_merge(lake, table):
    populate_lake(lake)
    with stop_while_writing(*table.split()), pytest.raises(InjectedFailure):
        merge_lot_codes(lake)
    merge_lot_codes(lake)
    assert_merged(lake)


@pytest.mark.parametrize("table", ["gold yield_weather", "silver weather"])
def test_rerun_completes_interrupted_merge_with_large_files(lake, table, monkeypatch):
    monkeypatch.setattr("contractlake.sources.table.LARGE_FILE_BYTES", 1)
    lake = Lake(lake.spark, lake.root, lot_folders=False)
    populate_lake(lake)
    with stop_while_writing(*table.split()), pytest.raises(InjectedFailure):
        merge_lot_codes(lake)
    merge_lot_codes(lake)
    assert_merged(lake)
