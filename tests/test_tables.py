"""Tests for table storage: partitioning, merges, compaction, the catalog and interrupted writes."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from contractlake import WEATHER, Lake, clean
from contractlake.plans.corrections import merge_into_silver
from contractlake.plans.layers import write_silver
from contractlake.sources.files import Location
from contractlake.sources.merge import insert_new
from contractlake.sources.scratch import shared_folder, staged
from tests.faults import InjectedFailure, stop_while_writing
from tests.samples import (
    day,
    get_file_mtimes,
    make_df,
    make_harvest,
    make_message,
    make_reading,
    collect_rows,
    collect_values,
)


def weather(*keys: tuple[str | None, int]) -> DataFrame:
    return make_df(
        [(day(n), lot, 30.0, 15.0, 2.0, 60.0) for lot, n in keys], WEATHER.typed_schema
    )


def test_special_lot_codes_round_trip_as_partition_values_and_can_be_filtered(
    spark, tmp_path
):
    lots = [
        None,
        " a ",
        "007",
        "1e3",
        "2024-01-01",
        "_x",
        "a/b=c%2F",
        "{[*?]}^\\#'\":\n",
        "ñ+,",
    ]
    table = Lake(spark, str(tmp_path / "odd [root] {1}")).silver("weather")
    table.overwrite(weather(*[(lot, 0) for lot in lots]))
    assert collect_values(table.read(), "lote") == lots
    for selected_lots in (lots[::2], lots[1::2], ["007"], []):
        assert (
            collect_values(table.read_where("lote", [*selected_lots, "absent"]), "lote")
            == selected_lots
        )
    assert (
        spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
        == "true"
    )


def test_lot_partitioning_requires_jvm_support_for_utf8_paths(lake, monkeypatch):
    monkeypatch.setattr(Location, "takes_accented_names", lambda _: False)
    with pytest.raises(RuntimeError, match="UTF-8"):
        lake.gold()
    assert replace(lake, lot_folders=False).gold().is_new()


def test_empty_table_preserves_schema(lake):
    table = lake.silver("weather")
    table.overwrite_partitions(weather())
    assert table.read().schema == WEATHER.typed_schema and table.read().isEmpty()


def test_partition_layout_detection_ignores_non_data_files(lake):
    table = lake.silver("weather")
    table.overwrite_partitions(weather(("A", 0)))
    for n in range(30):
        (table.location / f"note-{n}.txt").write_text("left here by hand")
    table.overwrite_partitions(weather(("B", 0)))
    assert collect_values(table.read(), "lote") == ["A", "B"]


def test_failed_write_commits_no_rows_and_does_not_affect_later_writes(lake):
    table = lake.silver("weather")
    table.overwrite_partitions(weather(("A", 0)))
    failing_expr = when(col("lote") == "B", raise_error("made-up failure")).otherwise(
        1.0
    )
    df = weather(("A", 1), ("B", 1)).repartition(2).withColumn("temp_max", failing_expr)
    with pytest.raises(PySparkException, match="made-up failure"):
        replace(table, sort_by=(), daily_series=()).overwrite_partitions(df)
    table.append(weather(("C", 2)))
    assert collect_rows(table.read(), "lote", "fecha") == [("A", day(0)), ("C", day(2))]


def test_orphaned_task_output_is_never_committed(lake):
    table = lake.silver("weather")
    task_output_dir = (
        table.location / "_temporary/0/task_202501010000_0001_m_000000/lote=killed"
    )
    weather(("killed", 0)).drop("lote").write.parquet(task_output_dir.path)
    assert table.read().isEmpty()
    table.overwrite_partitions(weather(("A", 0)))
    assert collect_values(table.read(), "lote") == ["A"]


def test_redelivery_overwrites_only_matching_seasons_and_lots(any_lake):
    initial_harvests = [
        make_harvest(campana=season, lote=lot)
        for season in ("2023", "2024")
        for lot in (None, "A", "B")
    ]
    silver = write_silver(any_lake, "yield", make_df(initial_harvests))
    other_season_mtimes = get_file_mtimes(silver, "campana=2023")
    redelivered_harvests = [
        make_harvest(lote=lot, fecha_cosecha="2024-01-01") for lot in (None, "A")
    ]
    write_silver(
        any_lake,
        "yield",
        make_df([*redelivered_harvests, make_harvest(lote="B", rinde_kg_ha="-1")]),
    )
    assert collect_rows(
        silver.read_where("campana", ["2024"]), "lote", "fecha_cosecha"
    ) == [
        (None, day(0)),
        ("A", day(0)),
        ("B", day(74)),
    ]
    assert get_file_mtimes(silver, "campana=2023") == other_season_mtimes

    all_mtimes = get_file_mtimes(silver)
    write_silver(any_lake, "yield", make_df([make_harvest(fecha_cosecha="never")]))
    assert get_file_mtimes(silver) == all_mtimes


def test_weather_redelivery_overwrites_lot_across_all_periods(any_lake):
    write_silver(any_lake, "weather", weather(("A", 0), ("A", 40), ("B", 0)))
    silver = write_silver(any_lake, "weather", weather(("A", 80)))
    assert collect_rows(silver.read(), "lote", "fecha") == [
        ("A", day(80)),
        ("B", day(0)),
    ]


def test_merge_upserts_latest_message_without_rewriting_unaffected_files(any_lake):
    silver = write_silver(any_lake, "weather", weather(("A", 60), ("A", 61), ("B", 0)))
    unaffected_partition = "lote=B" if any_lake.lot_folders else "fecha_month=2024-01"
    unaffected_mtimes = get_file_mtimes(silver, unaffected_partition)
    first_batch = [
        make_message(2, 5, make_reading(temp_max=None)),
        make_message(3, 5, make_reading(lote="", temp_max="3")),
    ]
    ignored_messages = [
        make_message(8, 1, make_reading(temp_max="8")),
        make_message(9, 9, make_reading(temp_max="99")),
    ]
    merge_into_silver(any_lake, "weather", make_df(first_batch))
    mtimes_after_merge = get_file_mtimes(silver)
    merge_into_silver(any_lake, "weather", make_df(ignored_messages + first_batch))
    assert collect_rows(silver.read(), "lote", "fecha", "temp_max") == [
        (None, day(60), 3.0),
        ("A", day(60), None),
        ("A", day(61), 30.0),
        ("B", day(0), 30.0),
    ]
    assert get_file_mtimes(silver) == mtimes_after_merge
    assert (
        unaffected_mtimes
        and get_file_mtimes(silver, unaffected_partition) == unaffected_mtimes
    )


@pytest.mark.parametrize("new_lots", [0, 200])
def test_merge_prunes_partitions_without_messages(lake, new_lots):
    silver = write_silver(lake, "weather", weather(("A", 60), ("B", 60)))
    for file in get_file_mtimes(silver, "lote=B"):
        Path(file).write_text("made up for the test: no Parquet reader can open this")
    lots = ["A", *map(str, range(new_lots))]
    messages = [
        make_message(n, 0, make_reading(lote=lot, temp_max="1"))
        for n, lot in enumerate(lots)
    ]
    merge_into_silver(lake, "weather", make_df(messages))
    assert collect_values(silver.read_where("lote", lots), "temp_max") == [1.0] * len(
        lots
    )


def test_merge_writes_each_unchanged_row_once(any_lake, monkeypatch):
    silver = write_silver(
        any_lake, "weather", weather(*[("A", n) for n in range(60, 91)])
    )
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        row_counts.append(writer._df.filter("temp_max = 30").count())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    merge_into_silver(
        any_lake, "weather", make_df([make_message(1, 0, make_reading(temp_max="1"))])
    )
    assert sum(row_counts) == 30 and collect_values(silver.read(), "temp_max") == [
        1.0,
        *[30.0] * 30,
    ]


def test_merge_interrupted_during_file_move_does_not_lose_or_duplicate_rows(
    lake, monkeypatch
):
    silver = write_silver(
        lake, "weather", weather(*[(lot, n) for lot in "AB" for n in (60, 61)])
    )
    corrections_df = make_df(
        [make_message(1, 0, make_reading(lote=lot, temp_max="1")) for lot in "AB"]
    )
    original_move = Location._move

    def move_or_fail(source: Location, target: Location) -> list:
        if "/lote=B/" in source.path:
            raise InjectedFailure("stopped while moving")
        return original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Location, "_move", move_or_fail)
        merge_into_silver(lake, "weather", corrections_df)
    assert collect_values(silver.read(), "temp_max") == [1.0, 1.0, 30.0, 30.0]
    merge_into_silver(lake, "weather", corrections_df)
    parquet_df = lake.spark.read.parquet(silver.location.path)
    assert collect_values(parquet_df, "temp_max") == [1.0, 1.0, 30.0, 30.0]


def test_interrupted_merge_loses_no_rows_and_can_be_retried(any_lake):
    silver = write_silver(
        any_lake, "weather", weather(("A", 60), ("A", 61), ("A", 62), ("B", 0))
    )
    correction_df = make_df([make_message(1, 0, make_reading(temp_max="1"))])
    with stop_while_writing("silver", "weather"), pytest.raises(InjectedFailure):
        merge_into_silver(any_lake, "weather", correction_df)
    assert collect_values(silver.read(), "temp_max") == [1.0, 30.0, 30.0, 30.0]
    merge_into_silver(any_lake, "weather", correction_df)
    parquet_df = any_lake.spark.read.parquet(silver.location.path)
    assert collect_values(parquet_df, "temp_max") == [1.0, 30.0, 30.0, 30.0]


def test_undeclared_month_column_is_not_treated_as_partition_column(lake):
    lake = replace(lake, lot_folders=False)
    write_silver(lake, "weather", make_df([make_reading(month="March")]))
    silver = merge_into_silver(
        lake, "weather", make_df([make_message(1, 0, make_reading(month="marzo"))])
    )
    assert collect_rows(silver.read(), "fecha", "month") == [(day(60), "marzo")]


@pytest.mark.parametrize("keys", [(), ("fecha",)])
def test_merge_rejects_key_that_does_not_determine_partition(lake, keys):
    lake = replace(lake, weather=replace(WEATHER, unique_keys=keys))
    with pytest.raises(ValueError, match="key"):
        merge_into_silver(
            lake, "weather", make_df([make_message(1, 0, make_reading())])
        )


def test_retrying_interrupted_insert_does_not_duplicate_rows(lake):
    table = lake.silver("weather")
    df = weather(("A", 0), ("A", 1), (None, 0), (None, 1))
    with stop_while_writing("silver", "weather"), pytest.raises(InjectedFailure):
        insert_new(table, df, WEATHER.unique_keys)
    insert_new(table, df, WEATHER.unique_keys)
    assert collect_rows(table.read()) == collect_rows(df)


def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(weather(("A", 0))) as staged_df:
        file_uri = staged_df.inputFiles()[0].replace("file://", "file:")
        assert file_uri.startswith(shared_folder(spark).uri) and staged_df.count() == 1
    assert not Path(file_uri.removeprefix("file:")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_table_names_that_are_unsafe_path_segments(lake, name):
    with pytest.raises(ValueError, match="cannot name a table"):
        lake.folder("bronze", name)
