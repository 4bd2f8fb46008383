"""Tests for the yield, weather and gold analyses against hand-computed results."""

from datetime import date

import pytest

from tests.samples import (
    day,
    make_harvest,
    make_message,
    make_reading_on_day,
    make_reading,
    collect_rows,
)


def make_lot_harvest(
    lot: str | None,
    yield_kg_ha: float | None,
    area_ha: float = 1,
    **overrides: str | None,
) -> dict:
    return make_harvest(
        lote=lot,
        rinde_kg_ha=None if yield_kg_ha is None else str(yield_kg_ha),
        superficie_ha=str(area_ha),
        **overrides,
    )


def test_production_cube_separates_null_crop_from_subtotals_and_counts_distinct_lots(
    ask,
):
    rows = [
        make_lot_harvest("A", 1000, 1),
        make_lot_harvest(None, 3000, 3),
        make_lot_harvest("A", 500, 4, campana="2023", cultivo=None),
        make_lot_harvest("no area", 9, 0),
        make_lot_harvest("no yield", None),
    ]
    assert collect_rows(ask("production_cube", yield_extract=rows)) == [
        ("crop", None, None, 1, 1, 4, 2, 500),
        ("crop", None, "soja", 2, 1, 4, 10, 2500),
        ("season", "2023", None, 1, 1, 4, 2, 500),
        ("season", "2024", None, 2, 1, 4, 10, 2500),
        ("season_crop", "2023", None, 1, 1, 4, 2, 500),
        ("season_crop", "2024", "soja", 2, 1, 4, 10, 2500),
        ("total", None, None, 3, 1, 8, 12, 1500),
    ]


def test_top_ten_lots_rank_by_rounded_ratio_then_lot_code_and_date(ask):
    lots = [f"L{n}" for n in range(10)]
    rows = [make_lot_harvest(lot, 100 + n / 1000) for n, lot in enumerate(lots)] + [
        make_lot_harvest("dry", 9000)
    ]
    rows += [
        make_lot_harvest("best", yield_kg_ha, fecha_cosecha=str(day(n)))
        for n, yield_kg_ha in enumerate([10, 200, 200.001])
    ]
    weather = [make_reading(lote=lot) for lot in [*lots, "best"]] + [
        make_reading(lote="dry", precipitacion_mm="0")
    ]
    top_lots_df = ask(
        "top_lots_by_rain_efficiency", yield_extract=rows, weather_extract=weather
    )
    assert collect_rows(top_lots_df)[0] == (
        "2024",
        "soja",
        1,
        "best",
        day(1),
        200,
        2,
        100,
    )
    assert collect_rows(top_lots_df, "lot_rank", "lote") == list(
        enumerate(["best", *lots[:9]], 1)
    )


def test_yield_change_compares_with_previous_season_of_same_crop(ask):
    rows = [
        make_lot_harvest("A", 0, campana="2019"),
        make_lot_harvest("A", 100, 1, campana="2020"),
        make_lot_harvest("A", 500, 3, campana="2020", fecha_cosecha="2020-01-01"),
        make_lot_harvest("A", 70, campana="2023", cultivo="trigo"),
        make_lot_harvest("A", 9, campana="2023/24"),
        make_lot_harvest("A", 600),
    ]
    assert collect_rows(ask("yield_season_change", yield_extract=rows)) == [
        ("A", "soja", "2019", 0, None, None, None),
        ("A", "soja", "2020", 400, "2019", 0, None),
        ("A", "soja", "2024", 600, "2020", 400, 1.5),
        ("A", "trigo", "2023", 70, None, None, None),
    ]


def test_lots_with_equal_rounded_yield_share_rank(ask):
    partial_harvests = [
        make_lot_harvest("A", 299.9),
        make_lot_harvest("A", 300, fecha_cosecha="2024-01-01"),
    ]
    other_harvests = [
        make_lot_harvest("B", 300.04),
        make_lot_harvest("C", 100),
        make_lot_harvest("D", 50),
        make_lot_harvest(None, 9),
        make_lot_harvest("E", 0, cultivo="x"),
    ]
    assert collect_rows(
        ask(
            "lot_yield_benchmark", yield_extract=partial_harvests + other_harvests
        ).drop("campana")
    ) == [
        ("soja", "A", 300, 4, 200, 1, 1.5),
        ("soja", "B", 300, 4, 200, 1, 1.5),
        ("soja", "C", 100, 4, 200, 3, 0.5),
        ("soja", "D", 50, 4, 200, 4, 0.25),
        ("x", "E", 0, 1, 0, 1, None),
    ]


def test_correlation_requires_100_days_and_nonzero_variance(ask):
    lots = {
        "A": (100, 10, 100),
        "B": (100, 20, 300),
        "C": (120, 30, 200),
        "short": (99, 40, 9000),
    }
    weather = [
        make_reading_on_day(
            73 - n,
            lote=lot,
            temp_max=str(temp_max),
            precipitacion_mm=None,
            humedad_pct=None,
        )
        for lot, (num_days, temp_max, _) in lots.items()
        for n in range(num_days)
    ]
    rows = [
        make_lot_harvest(lot, yield_kg_ha) for lot, (_, _, yield_kg_ha) in lots.items()
    ]
    rows += [make_lot_harvest(lot, 7, cultivo="trigo", campana="2023") for lot in "AB"]
    assert collect_rows(
        ask("yield_weather_correlation", yield_extract=rows, weather_extract=weather)
    ) == [
        pytest.approx(("soja", "avg_temp_max", 3, 0.5, 5, 100)),
        ("soja", "avg_temp_min", 3, None, None, None),
        ("trigo", "avg_temp_max", 2, None, 0, 7),
        ("trigo", "avg_temp_min", 2, None, None, None),
    ]


def test_growing_period_covers_120_days_before_harvest(ask):
    weather = [
        make_reading_on_day(n, precipitacion_mm=precip_mm)
        for n, precip_mm in {-1: "1", 0: "2", 119: "4", 120: "8"}.items()
    ]
    rows = [
        make_lot_harvest(lot, 60, fecha_cosecha=str(day(n)))
        for lot in (None, "A")
        for n in (-1, 120, 241)
    ]
    result_df = ask(
        "gold_preharvest_weather",
        yield_extract=rows,
        weather_extract=[*weather, make_reading(lote="")],
    )
    actual = collect_rows(
        result_df, "lote", "fecha_cosecha", "total_precip_mm", "dias_con_datos_clima"
    )
    assert [row[2:] for row in actual] == [*[(None, None)] * 4, (6, 2), (None, None)]


def test_weather_summary_includes_every_non_null_lot(ask):
    weather = [make_reading(), make_reading(lote="station"), make_reading(lote=None)]
    harvests = [make_harvest(), make_harvest(lote="field"), make_harvest(lote=None)]
    assert collect_rows(
        ask("lot_weather_summary", yield_extract=harvests, weather_extract=weather)
    ) == [
        ("A", 30, 15, 2, 60, 1),
        ("field", None, None, None, None, None),
        ("station", 30, 15, 2, 60, 1),
    ]


def test_monthly_precipitation_normal_weights_days_equally(ask):
    precip_by_date = {
        "2023-01-05": "9",
        "2024-01-01": "1",
        "2024-01-09": None,
        "2024-01-31": "2",
        "2024-02-01": None,
    }
    rows = [
        make_reading(fecha=reading_date, precipitacion_mm=precip_mm)
        for reading_date, precip_mm in precip_by_date.items()
    ]
    assert collect_rows(
        ask(
            "monthly_weather_summary",
            weather_extract=[*rows, make_reading(fecha="2019-01-01")],
        )
    ) == [
        ("A", date(2023, 1, 1), 1, 30, 15, 60, 9, 9, 4),
        ("A", date(2024, 1, 1), 3, 30, 15, 60, 3, 1.5, 4),
        ("A", date(2024, 2, 1), 1, 30, 15, 60, None, None, None),
    ]


def test_rolling_windows_use_calendar_days_and_ytd_resets_each_year(ask):
    readings_by_day = {
        -1: ("0.1", "10"),
        0: (None, None),
        5: ("0.2", "20"),
        6: ("0", "40"),
        28: ("0", None),
        29: ("0", "1"),
    }
    rows = [
        make_reading_on_day(n, precipitacion_mm=precip_mm, temp_max=temp_max)
        for n, (precip_mm, temp_max) in readings_by_day.items()
    ]
    assert collect_rows(ask("rolling_weather", weather_extract=rows).drop("lote")) == [
        (day(-1), 0.1, 0.1, 0.1, 10, 1),
        (day(0), 0.1, 0.1, None, 10, 2),
        (day(5), 0.3, 0.3, 0.2, 15, 3),
        (day(6), 0.2, 0.3, 0.2, 30, 4),
        (day(28), 0, 0.3, 0.2, None, 5),
        (day(29), 0, 0.2, 0.2, 1, 5),
    ]


def test_gap_fill_interpolates_only_gaps_up_to_seven_days(ask):
    temps_by_day = {0: ("0", None), 8: ("8", "0"), 11: (None, "1"), 17: ("30", None)}
    rows = [
        make_reading_on_day(n, temp_max=temp_max, temp_min=temp_min)
        for n, (temp_max, temp_min) in temps_by_day.items()
    ]
    filled_rows = collect_rows(
        ask("weather_gap_fill", weather_extract=rows).drop("lote")
    )
    assert [row[0] for row in filled_rows] == list(map(day, range(18)))
    assert [row[1:] for row in filled_rows] == [
        (True, 0, None, 0),
        *[(False, n, None, 1) for n in range(1, 8)],
        (True, 8, 0, 0),
        (False, None, 0.333333, 1),
        (False, None, 0.666667, 1),
        (True, None, 1, 0),
        *[(False, None, None, 0)] * 5,
        (True, 30, None, 0),
    ]


def test_refresh_diff_reports_only_changes_after_rounding(ask):
    lots = ["rain", "same", "tiny", None]
    yield_updates = [
        make_lot_harvest("same", 1),
        make_harvest(lote="same"),
        make_lot_harvest(None, None, 10),
        make_lot_harvest("new", 5),
    ]
    yield_updates.append(make_lot_harvest("A", 5, campana="2023"))
    diff_df = ask(
        "gold_refresh_diff",
        yield_extract=[make_harvest(lote=lot) for lot in lots],
        weather_extract=[make_reading(lote=lot) for lot in lots],
        yield_feed=[make_message(n, n, row) for n, row in enumerate(yield_updates)],
        weather_feed=[
            make_message(1, 0, make_reading(lote="rain", precipitacion_mm="3")),
            make_message(2, 0, make_reading(lote="tiny", temp_max="30.04")),
        ],
    )
    assert collect_rows(diff_df.drop("campana", "fecha_cosecha")) == [
        (None, "changed", "rinde_kg_ha", 3000, None, None, None),
        ("new", "added", None, None, 5, None, None),
        (
            "rain",
            "changed",
            "rinde_por_mm_precip,total_precip_mm",
            3000,
            3000,
            1500,
            1000,
        ),
    ]


def test_incremental_refresh_uses_latest_valid_message_and_breaks_ties_by_highest_id(
    ask,
):
    feed = [
        make_message(9, 0, make_lot_harvest("A", 10)),
        make_message(2, 1, make_lot_harvest("A", 20)),
        make_message(3, 1, make_lot_harvest("A", 30)),
        make_message(4, 2, make_lot_harvest("A", -1)),
        make_message(5, 0, make_lot_harvest(None, None)),
        make_message(6, 0, make_lot_harvest("A", 8, campana="2025")),
    ]
    harvests = [make_harvest(lote=lot) for lot in (None, "A", "B")]
    gold_df = ask(
        "gold_incremental_refresh",
        yield_extract=harvests,
        weather_extract=[make_reading()],
        yield_feed=feed,
    )
    assert collect_rows(
        gold_df, "campana", "lote", "rinde_kg_ha", "rinde_por_mm_precip", "message_id"
    ) == [
        ("2024", None, None, None, 5),
        ("2024", "A", 30, 15, 3),
        ("2024", "B", 3000, None, None),
        ("2025", "A", 8, 4, 6),
    ]
