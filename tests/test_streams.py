"""Streaming tests covering micro-batches, restarts, failures, and late or duplicate messages."""

from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from contractlake import WEATHER, YIELD, Deliveries, clean
from contractlake.operators.enrich import summarize_weather
from contractlake.plans.intake import malformed_table, uploads_table
from contractlake.plans.layers import write_silver
from contractlake.sources.table import Table
from contractlake.streaming import layers
from contractlake.streaming.quality_windows import stream_window_checks, windows_table
from contractlake.streaming.silences import silences_table, stream_silences
from tests.faults import stop_while_writing
from tests.samples import (
    YIELD_HEADER,
    timestamp_at,
    append_delivery_file,
    get_file_mtimes,
    make_df,
    make_harvest,
    make_message,
    make_reading,
    collect_rows,
    make_upload,
)


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def deliveries(spark, inbox: Path) -> Deliveries:
    return Deliveries(spark, str(inbox), files_per_batch=1)


def fail_and_resume(
    start_query: Callable[[], StreamingQuery], layer: str, table_name: str
) -> None:
    with stop_while_writing(layer, table_name), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def corrupt_partition(table: Table, partition: str) -> dict[str, int]:
    """Corrupt a partition's files so any batch that reads them fails, and return their mtimes."""
    for file in get_file_mtimes(table, partition):
        Path(file).write_text("made up for the test: no Parquet reader can open this")
    return get_file_mtimes(table, partition)


def test_uploads_are_ingested_into_bronze_exactly_once(lake, inbox, deliveries):
    def start_query() -> StreamingQuery:
        return layers.stream_uploads(lake, "yield", deliveries.upload_stream())

    content = f"{YIELD_HEADER}\n2024,A,soja,1,1,x\n2024,A,soja,1,1,x\ncut,short"
    append_delivery_file(inbox, "csv_files", [make_upload(1, "yield", content)])
    start_query().awaitTermination()
    append_delivery_file(
        inbox,
        "csv_files",
        [make_upload(2, "yield", content), make_upload(3, "weather", content)],
    )
    fail_and_resume(start_query, "bronze", "yield_uploads")
    records = collect_rows(uploads_table(lake, "yield").read(), "file_id", "record_no")
    assert records == [(1, 1), (1, 2), (2, 1), (2, 2)]
    malformed_lines = collect_rows(
        malformed_table(lake, "yield").read(), "file_id", "line"
    )
    assert malformed_lines == [(1, "cut,short"), (2, "cut,short")]


def test_out_of_order_message_does_not_overwrite_newer_record(
    any_lake, inbox, deliveries
):
    def start_query() -> StreamingQuery:
        return layers.stream_silver(
            any_lake, "weather", deliveries.feed_stream(WEATHER)
        )

    first_batch = [
        make_message(n, 5, make_reading(fecha=f"2024-03-0{n}")) for n in (1, 2, 3)
    ]
    append_delivery_file(inbox, "weather_feed", first_batch)
    start_query().awaitTermination()
    older_message = make_message(8, 4, make_reading())
    newer_message = make_message(9, 6, make_reading(fecha="2024-03-02"))
    append_delivery_file(inbox, "weather_feed", [older_message, newer_message])
    append_delivery_file(inbox, "weather_feed", first_batch)
    fail_and_resume(start_query, "silver", "weather")
    assert collect_rows(any_lake.silver("weather").read(), "message_id") == [
        (1,),
        (3,),
        (9,),
    ]


def test_yield_messages_are_enriched_once_despite_redelivery(lake, inbox, deliveries):
    def start_query() -> StreamingQuery:
        summary_df = summarize_weather(clean(make_df([make_reading()]), WEATHER))
        return layers.stream_enriched_reports(
            lake, deliveries.feed_stream(YIELD), summary_df
        )

    message = make_message(1, 0, make_harvest())
    append_delivery_file(inbox, "yield_feed", [message, message])
    start_query().awaitTermination()
    second_batch = [
        make_message(2, 1, make_harvest(rinde_kg_ha="5")),
        make_message(3, 2, make_harvest(lote=None)),
        message,
    ]
    append_delivery_file(inbox, "yield_feed", second_batch)
    fail_and_resume(start_query, "gold", "yield_reports")
    enriched_df = layers.enriched_reports_table(lake).read()
    assert collect_rows(enriched_df, "message_id", "rinde_por_mm_precip") == [
        (1, 1500),
        (2, 2.5),
        (3, None),
    ]


def test_gold_stream_applies_corrections_from_both_feeds(any_lake, inbox, deliveries):
    def start_query() -> StreamingQuery:
        feeds = deliveries.feed_stream(YIELD), deliveries.feed_stream(WEATHER)
        return layers.stream_gold(any_lake, "2024", *feeds)

    def collect_gold_rows() -> list[tuple]:
        columns = ("lote", "rinde_kg_ha", "total_precip_mm", "dias_con_datos_clima")
        return collect_rows(any_lake.gold().read(), *columns)

    write_silver(
        any_lake, "yield", make_df([make_harvest(), make_harvest(lote="quiet")])
    )
    write_silver(
        any_lake, "weather", make_df([make_reading(), make_reading(fecha="2020-01-01")])
    )
    append_delivery_file(
        inbox, "yield_feed", [make_message(1, 0, make_harvest(lote="B"))]
    )
    append_delivery_file(
        inbox, "weather_feed", [make_message(1, 0, make_reading(lote="B"))]
    )
    start_query().awaitTermination()
    assert collect_gold_rows() == [
        ("A", 3000, 4, 2),
        ("B", 3000, 2, 1),
        ("quiet", 3000, None, None),
    ]

    corrections = [
        make_reading(precipitacion_mm="7"),
        make_reading(lote="B", precipitacion_mm=None),
    ]
    append_delivery_file(
        inbox,
        "weather_feed",
        [make_message(n, 1, row) for n, row in enumerate(corrections, 2)],
    )
    start_query().awaitTermination()
    assert collect_gold_rows() == [
        ("A", 3000, 9, 2),
        ("B", 3000, None, 1),
        ("quiet", 3000, None, None),
    ]

    append_delivery_file(
        inbox,
        "yield_feed",
        [make_message(2, 2, make_harvest(lote="B", rinde_kg_ha="5"))],
    )
    append_delivery_file(
        inbox, "weather_feed", [make_message(4, 2, make_reading(fecha="2024-03-02"))]
    )
    fail_and_resume(start_query, "gold", "weather_totals")
    assert collect_gold_rows() == [
        ("A", 3000, 11, 3),
        ("B", 5, None, 1),
        ("quiet", 3000, None, None),
    ]


def test_gold_is_initialized_before_first_message(lake, inbox, deliveries):
    write_silver(lake, "yield", make_df([make_harvest()]))
    write_silver(lake, "weather", make_df([make_reading()]))
    for feed_name in ("yield_feed", "weather_feed"):
        (inbox / f"{feed_name}.parquet").mkdir(parents=True)
    feeds = deliveries.feed_stream(YIELD), deliveries.feed_stream(WEATHER)
    layers.stream_gold(lake, "2024", *feeds).awaitTermination()
    assert collect_rows(lake.gold().read(), "lote", "rinde_por_mm_precip") == [
        ("A", 1500)
    ]


def test_upload_batch_does_not_read_other_date_partitions(lake, inbox, deliveries):
    bronze = uploads_table(lake, "yield")
    content = f"{YIELD_HEADER}\n2024,A,soja,1,1,x"
    for file_id, hours in enumerate([0, 24, 25]):
        append_delivery_file(
            inbox, "csv_files", [make_upload(file_id, "yield", content, hours)]
        )
        layers.stream_uploads(
            lake, "yield", deliveries.upload_stream()
        ).awaitTermination()
        assert corrupt_partition(bronze, "received_at_day=2025-03-01")
    assert collect_rows(bronze.read_partitions([("2025-03-02",)]), "file_id") == [
        (1,),
        (2,),
    ]


def test_late_message_is_counted_once_in_its_original_window(lake, inbox, deliveries):
    def start_query() -> StreamingQuery:
        return stream_window_checks(lake, "weather", deliveries.feed_stream(WEATHER))

    first_batch = [
        make_message(1, 5.99, make_reading()),
        make_message(2, 6, make_reading(temp_max="junk")),
    ]
    append_delivery_file(inbox, "weather_feed", first_batch)
    start_query().awaitTermination()
    late_messages = [
        make_message(3, 0, make_reading(fecha=None)),
        make_message(4, 1, make_reading(temp_min="99")),
    ]
    append_delivery_file(inbox, "weather_feed", late_messages + first_batch)
    fail_and_resume(start_query, "reports", "weather_messages")
    assert collect_rows(windows_table(lake, "weather").read()) == [
        (timestamp_at(-18), 3, 2, 2, 100 / 3, False),
        (timestamp_at(6), 1, 1, 0, 0.0, True),
    ]


@pytest.mark.parametrize("failing", ["weather_silences", "weather_seen"])
def test_late_message_splits_or_removes_silence_interval(
    lake, inbox, deliveries, failing
):
    def start_query() -> StreamingQuery:
        return stream_silences(lake, "weather", deliveries.feed_stream(WEATHER))

    def send_events(*events: tuple[str | None, int]) -> None:
        append_delivery_file(
            inbox,
            "weather_feed",
            [make_message(n, n, make_reading(lote=lot)) for lot, n in events],
        )

    send_events(("A", 0), ("A", 72), ("B", 1), ("B", 101), ("C", 2))
    start_query().awaitTermination()
    assert collect_rows(silences_table(lake, "weather").read_declared()) == [
        ("A", timestamp_at(0), timestamp_at(72), 72),
        ("B", timestamp_at(1), timestamp_at(101), 100),
        ("C", timestamp_at(2), None, 99),
    ]
    send_events(("A", 36), ("B", 51), (None, 105))
    fail_and_resume(start_query, "reports", failing)
    assert collect_rows(silences_table(lake, "weather").read_declared()) == [
        ("B", timestamp_at(1), timestamp_at(51), 50),
        ("B", timestamp_at(51), timestamp_at(101), 50),
        ("C", timestamp_at(2), None, 103),
    ]


def test_silence_intervals_are_independent_of_batching(lake, inbox, deliveries):
    rng = Random(3)
    events = [
        (lot, rng.randrange(0, 600, 6))
        for lot in [*"ABCDEF", None]
        for _ in range(rng.randint(1, 14))
    ]
    rng.shuffle(events)
    for batch_index in range(4):
        append_delivery_file(
            inbox,
            "weather_feed",
            [
                make_message(n, n, make_reading(lote=lot))
                for lot, n in events[batch_index::4]
            ],
        )
    stream_silences(lake, "weather", deliveries.feed_stream(WEATHER)).awaitTermination()

    latest_hour = max(hours for _, hours in events)
    expected = []
    for lot in "ABCDEF":
        for start, end in pairwise(
            [*sorted(hours for event_lot, hours in events if event_lot == lot), None]
        ):
            if (gap_hours := (latest_hour if end is None else end) - start) > 36:
                expected.append(
                    (lot, timestamp_at(start), end and timestamp_at(end), gap_hours)
                )
    assert collect_rows(silences_table(lake, "weather").read_declared()) == expected


def test_batch_does_not_read_or_rewrite_silence_intervals_ending_before_it(
    lake, inbox, deliveries
):
    table = silences_table(lake, "weather")
    corrupted_mtimes = {}
    for batch_hours in ([0, 48, 200], [100, 250]):
        append_delivery_file(
            inbox,
            "weather_feed",
            [make_message(n, n, make_reading()) for n in batch_hours],
        )
        stream_silences(
            lake, "weather", deliveries.feed_stream(WEATHER)
        ).awaitTermination()
        corrupted_mtimes = corrupted_mtimes or corrupt_partition(
            table, "resumed_at_day=2025-03-03"
        )
    assert (
        corrupted_mtimes and corrupted_mtimes.items() <= get_file_mtimes(table).items()
    )
    later_silences_df = table.read_partitions(
        [(f"2025-03-{n:02d}",) for n in range(4, 20)]
    )
    assert collect_rows(later_silences_df, "silent_from", "silent_hours") == [
        (timestamp_at(48), 52),
        (timestamp_at(100), 100),
        (timestamp_at(200), 50),
    ]
