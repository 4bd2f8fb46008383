"""Shared fixtures: a single Spark session, temporary lakes and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from contractlake import Lake, create_session
from contractlake.queries import QUERIES
from tests.made_up import write_delivery
from tests.samples import make_arrow_table, make_harvest, make_message, make_reading


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        conf={
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset so that jobs that depend on the session time zone fail.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["lot folders", "period folders"])
def any_lake(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> Lake:
    """Return a lake, parametrized over both partition layouts."""
    return Lake(
        spark, str(tmp_path / "lake"), lot_folders=request.param == "lot folders"
    )


@pytest.fixture
def ask(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a registered query on the given tables.

    Extracts and feeds that are not provided default to empty tables.
    """

    def run_query(query_name: str, **tables: object) -> DataFrame:
        for dataset, row in (("yield", make_harvest()), ("weather", make_reading())):
            tables.setdefault(f"{dataset}_extract", make_arrow_table([row])[:0])
            tables.setdefault(
                f"{dataset}_feed", make_arrow_table([make_message(0, 0, row)])[:0]
            )
        for name, rows in tables.items():
            table = make_arrow_table(rows) if isinstance(rows, list) else rows
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return input directories: two from TEST_DATA_DIR, one with edge cases, one with no rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "odd": write_delivery(tmp_path_factory.mktemp("odd")),
        "empty": write_delivery(tmp_path_factory.mktemp("empty"), empty=True),
    }
