"""Generate a small delivery of edge-case rows. All data, including corrupt text, is synthetic."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import (
    WEATHER_HEADER,
    YIELD_HEADER,
    make_arrow_table,
    day,
    make_harvest,
    make_message,
    make_reading,
    make_upload,
)

LOTS = ["007", "7", "Ñ 1/2, x=5%", 'say "hi"\nthen stop', None]
NUMBERS = [
    None,
    "",
    " ",
    " 12 ",
    "+1.5e1",
    ".5",
    "7.",
    "-0.0",
    "12,5",
    "3 mm",
    "NaN",
    " nan",
    "NA",
]
BOUNDS = [
    "-30",
    "-30.1",
    "-20",
    "0",
    "45",
    "55",
    "55.000001",
    "100",
    "500",
    "25000",
    "25000.5",
]
BAD_DATES = [None, "", "2024-02-30", "2024-3-5", " 2024-03-05", "05/03/2024"]
DATES = [*BAD_DATES, "1970-01-01", "2099-12-31"]
SEASONS = [None, "", "2023/24", "2024 "]
CROPS = [None, "", "Soja", "maiz", "sorgo"]


def write_delivery(output_dir: Path, empty: bool = False) -> str:
    """Write all source tables as Parquet. If `empty` is set, only the contract tables have rows."""
    rng = Random(7)
    weather_rows = _make_weather_rows(rng)
    yield_rows = _make_yield_rows(rng)
    tables = {
        "weather_extract": make_arrow_table(weather_rows),
        "yield_extract": make_arrow_table(yield_rows),
        "weather_feed": make_arrow_table(
            _feed(rng, rng.sample(_make_weather_rows(rng), 200))
        ),
        "yield_feed": make_arrow_table(
            _feed(rng, rng.sample(_make_yield_rows(rng), 90))
        ),
        "csv_files": make_arrow_table(_make_uploads()),
        "lineitem": _make_order_lines(),
        "customer": _make_customers(),
    }
    for name, table in tables.items():
        if empty:
            pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
        else:
            _write_shuffled_parts(rng, table, output_dir / f"{name}.parquet")
    for name, table in _make_contract_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _write_shuffled_parts(
    rng: Random, table: pa.Table, output_dir: Path, num_parts: int = 3
) -> None:
    output_dir.mkdir()
    indices = pa.array(rng.sample(range(table.num_rows), table.num_rows))
    for part in range(num_parts):
        pq.write_table(
            table.take(indices[part::num_parts]), output_dir / f"part-{part}.parquet"
        )


def _make_weather_rows(rng: Random) -> list[dict]:
    def make_row(lot: str | None, offset: int) -> dict:
        return make_reading(
            fecha=_maybe_corrupt(rng, day(offset), DATES),
            lote=lot,
            temp_max=_maybe_corrupt(
                rng, round(rng.uniform(-5, 35), 2), NUMBERS + BOUNDS
            ),
            temp_min=_maybe_corrupt(rng, offset // 6 - 9.5, NUMBERS + BOUNDS),
            precipitacion_mm=_maybe_corrupt(
                rng, rng.choice([0, 0, 0.95, 1, 12.25]), NUMBERS
            ),
            humedad_pct=(
                None if lot == "7" else _maybe_corrupt(rng, rng.randint(0, 100), BOUNDS)
            ),
        )

    day_offsets = [offset for offset in range(-70, 110) if not 20 <= offset < 28]
    rows = [
        make_row(lot, n)
        for lot in [*LOTS, "pad"]
        for n in day_offsets
        if rng.random() < 0.98
    ]
    # Add skew: a third of all rows are updates to a single key.
    rows += [make_row("007", 3) for _ in range(len(rows) // 2)]
    return [*rows, *rows[:20], dict.fromkeys(rows[0]), dict.fromkeys(rows[0], "")]


def _make_yield_rows(rng: Random) -> list[dict]:
    def make_row(lot: str | None, year: int, day_of_month: int) -> dict:
        return make_harvest(
            campana=_maybe_corrupt(rng, year, SEASONS),
            lote=lot,
            cultivo=_maybe_corrupt(
                rng, rng.choice(["soja", "maíz"]), CROPS, share=0.08
            ),
            rinde_kg_ha=_maybe_corrupt(
                rng, rng.randint(2500, 3500), NUMBERS + BOUNDS, share=0.15
            ),
            superficie_ha=_maybe_corrupt(
                rng, rng.randint(1, 400) / 4, NUMBERS + BOUNDS, share=0.1
            ),
            fecha_cosecha=_maybe_corrupt(
                rng, date(year, 4, day_of_month), DATES, share=0.05
            ),
        )

    lots = [*LOTS, " PAD"]
    years = (2021, 2023, 2024, 2025)
    rows = [
        make_row(lot, year, n) for lot in lots for year in years for n in (1, 2, 3, 9)
    ]
    rows += [make_row("007", 2024, 1) for _ in range(len(rows) // 2)]
    valid_season_row = make_harvest(campana="2022", fecha_cosecha="2022-04-01")
    return [*rows, *rows[:10], valid_season_row, dict.fromkeys(rows[0])]


def _maybe_corrupt(
    rng: Random, value: object, dirty_values: list, share: float = 0.03
) -> str | None:
    return rng.choice(dirty_values) if rng.random() < share else str(value)


def _feed(rng: Random, rows: list[dict]) -> list[dict]:
    """Build out-of-order messages, including timestamp ties and duplicate deliveries."""
    messages = [
        make_message(n, rng.randrange(0, 400, 6), row) for n, row in enumerate(rows)
    ]
    return messages + messages[::7]


def _make_uploads() -> list[dict]:
    valid_line = "2024-03-01,007,30,15,0,60"
    weather_csvs = [
        f"{WEATHER_HEADER}\n{valid_line}\n",
        f"{WEATHER_HEADER}\n{valid_line}\n",
        f'\ufeff{WEATHER_HEADER},note\r\n  \r\n2024-03-01,"Ñ 1/2, x=5%",30,15,0,60,\r\n',
        f"{WEATHER_HEADER}\n{valid_line}\n{valid_line}",
        f"{WEATHER_HEADER}\n{WEATHER_HEADER}\n{valid_line}",
        f"{WEATHER_HEADER}\n2024-03-01,007\n{valid_line},surplus",
        f"{WEATHER_HEADER}\n2019-12-31,007,30,15,0,60",
        f"{WEATHER_HEADER}\n2024-03-01,007,,15,0,60",
        f"lote,{WEATHER_HEADER},\nfirst,2024-03-01,second,NaN, 1.5 ,0,60,",
        f"{WEATHER_HEADER}\n{valid_line}".replace(",", ";"),
        WEATHER_HEADER,
        " \n\n",
        "",
        None,
    ]
    yield_csvs = [
        f"{YIELD_HEADER}\n2024,007,maíz,8000,12.5,2024-04-01\n2025,new,soja,1,1,2025-04-01",
        f"{YIELD_HEADER}\n,7,Soja,1e3,-1,2024-04-01\ncut,short",
        f"{YIELD_HEADER.replace('campana', 'campaña')}\n2024,7,soja,1,1,2024-04-01",
    ]
    files = [("weather", text) for text in weather_csvs] + [
        ("yield", text) for text in yield_csvs
    ]
    files += [("Yield", yield_csvs[0]), (None, "ph\n6.5"), (None, "ph\n6.5")]
    return [
        make_upload(n, dataset, text, hours=-90 * n)
        for n, (dataset, text) in enumerate(files)
    ]


def _make_order_lines() -> pa.Table:
    rows = [
        (1, 1, 0.08, "A", datetime(1995, 2, 1), "on the bounds"),
        (1, 1, 0.081, "a", datetime(2001, 6, 30, 23, 59), "the same key"),
        (2, None, float("nan"), "", None, None),
        (2, None, -0.01, None, datetime(1995, 1, 31, 23, 59), ""),
    ]
    return make_arrow_table(
        rows,
        "l_orderkey bigint, l_linenumber int, l_discount double, l_returnflag string, "
        "l_shipdate timestamp_ntz, l_comment string",
    )


def _make_customers() -> pa.Table:
    return make_arrow_table(
        [
            (1, ' "Ñ", Inc ', 3, -0.25, "FARM"),
            (2, "", None, None, None),
            (3, "007", 3, 1.0, ""),
        ],
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    )


def _make_contract_tables() -> dict[str, pa.Table]:
    versions = [
        (1, "yield", "no rules", None, None, None, None),
        (
            2,
            "yield",
            "strict",
            0.5,
            ["campana", "parcela"],
            date(2024, 1, 1),
            date(2024, 12, 31),
        ),
        (3, "yield", "loose", 100.0, [], date(2024, 1, 1), None),
        (
            4,
            "weather",
            "day first",
            10.0,
            ["lote", "fecha"],
            date(2020, 1, 1),
            date(2026, 12, 31),
        ),
        (5, "soil", "unknown dataset", 1.0, None, None, None),
    ]
    columns = [
        (20, 2, "cultivo", "string", False, 1.0, None, None, ["soja", None]),
        (21, 2, "rinde_kg_ha", "numeric", False, 2600.0, 3400.0, None, None),
        (22, 2, "parcela", "string", False, None, None, None, None),
        (23, 2, "fecha_cosecha", "date", None, None, None, None, None),
        (24, 2, "fecha_cosecha", "date", False, None, None, "%Y-%m-%d", None),
        (30, 3, "superficie_ha", "numeric", True, None, 90.0, None, None),
        (40, 4, "fecha", "date", False, None, None, "%d/%m/%Y", None),
        (41, 4, "lote", "string", True, None, None, None, []),
        (42, 4, "Temp_Max", "numeric", True, None, None, None, None),
    ]
    return {
        "contract_versions": make_arrow_table(
            versions,
            "contract_id bigint, dataset string, version_label string, max_null_pct double, "
            "unique_keys array<string>, min_date date, max_date date",
        ),
        "contract_columns": make_arrow_table(
            columns,
            "column_id bigint, contract_id bigint, column_name string, column_type string, "
            "is_nullable boolean, min_value double, max_value double, date_pattern string, "
            "allowed_values array<string>",
        ),
    }
