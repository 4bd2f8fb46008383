"""Tests for physical plan properties whose performance impact is only visible on large tables."""

import re

import pytest

from contractlake import WEATHER, YIELD, Deliveries, validate
from contractlake.operators.enrich import build_gold_rows
from contractlake.queries import QUERIES
from contractlake.session import settings
from tests.compare import get_executed_plan, written_plans


@pytest.fixture
def deliveries(spark, folders) -> Deliveries:
    return Deliveries(spark, folders["small"])


def test_validation_scans_once_parses_once_and_shuffles_only_counters(deliveries):
    plan = get_executed_plan(validate(deliveries.extract(WEATHER), WEATHER))
    assert plan.count("FileScan") == 1
    assert re.findall(r"Exchange (\w+)", plan) == ["SinglePartition"]
    assert plan.count("RLIKE") == 1


def test_clean_deduplicates_map_side_before_single_shuffle(deliveries):
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(
        deliveries.clean(WEATHER)
    ).split("Exchange")
    assert "partial_min" in pre_shuffle_plan and "Window" not in post_shuffle_plan


def test_gold_does_not_force_broadcast_join(spark, deliveries):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            build_gold_rows(deliveries.clean(YIELD), deliveries.clean(WEATHER))
        )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name", ["stored_contract_validation", "contract_change_impact"]
)
def test_all_contract_versions_share_one_scan_per_dataset(spark, folders, name):
    assert (
        get_executed_plan(QUERIES[name](spark, folders["small"])).count("FileScan") == 2
    )


@pytest.mark.parametrize(
    "name", ["top_lots_by_rain_efficiency", "violation_row_sample"]
)
def test_top_n_queries_use_partial_window_group_limit(spark, folders, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(QUERIES[name](spark, folders["small"])),
    )


def test_csv_file_gate_reads_content_once_to_parse_and_once_to_quarantine(
    spark, folders
):
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        QUERIES["csv_file_gate"](spark, folders["small"])
    assert len(re.findall("ReadSchema: struct<.*content:string", "".join(plans))) == 2


@pytest.mark.parametrize(
    "name", ["gold_preharvest_weather", "harvest_day_weather", "dry_spells"]
)
def test_preharvest_weather_queries_scan_each_extract_once(spark, folders, name):
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        plans.append(get_executed_plan(QUERIES[name](spark, folders["small"])))
    assert sorted(re.findall(r"(\w+)_extract.parquet", "".join(plans))) == [
        "weather",
        "yield",
    ]


def test_freshness_scans_once_and_prunes_to_date_and_lot_columns(spark, folders):
    plan = get_executed_plan(QUERIES["freshness_sla"](spark, folders["small"]))
    read_schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert read_schemas == ["fecha_cosecha:string", "fecha:string,lote:string"]
