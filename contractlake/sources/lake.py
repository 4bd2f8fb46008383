"""Data lake layout: raw files and the bronze, silver and gold layers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from contractlake.contracts import WEATHER, YIELD, Contract
from contractlake.functions.clock import PERIODS
from contractlake.operators.enrich import WEATHER_FIELDS
from contractlake.sources.files import Location, UniqueFolder
from contractlake.sources.scratch import shared_folder
from contractlake.sources.table import Table, period_column_name


@dataclass(frozen=True)
class Lake:
    """A data lake under `root`, which may be any path or URI that Spark can write to.

    Each dataset's raw file and tables are named after its contract.

    Attributes:
        harvests: Contract for the yield dataset, which is enriched in the gold layer.
        weather: Contract for the daily weather dataset, which is aggregated in the gold layer.
        other_contracts: Contracts for any additional datasets.
        lot_folders: Whether silver and gold use their contracts' partition keys, down to the lot
            level. If false, they are partitioned by season, or by `period` if they have no seasons,
            and sorted by lot within each partition. This avoids a small file per lot, and daily
            corrections rewrite only recent partitions instead of every lot's history. All jobs
            return the same rows either way, and a non-empty table keeps its existing layout.
        period: Granularity of time-based partitions: "year", "month" or "day".
    """

    spark: SparkSession
    root: str
    harvests: Contract = YIELD
    weather: Contract = WEATHER
    other_contracts: tuple[Contract, ...] = ()
    gold_name: str = "yield_weather"
    lot_folders: bool = True
    period: str = "month"

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(
                f"The period must be one of {list(PERIODS)}, not {self.period!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, lot_folders: bool = True) -> Self:
        """Return a new, empty lake in the session's shared directory."""
        return cls(
            spark,
            UniqueFolder(shared_folder(spark), "lake").path,
            lot_folders=lot_folders,
        )

    @property
    def contracts(self) -> tuple[Contract, ...]:
        return (self.harvests, self.weather, *self.other_contracts)

    def find_contract(self, dataset: str) -> Contract | None:
        return next(
            (contract for contract in self.contracts if contract.name == dataset), None
        )

    def contract(self, dataset: str) -> Contract:
        contract = self.find_contract(dataset)
        if contract is None:
            known_datasets = ", ".join(contract.name for contract in self.contracts)
            raise ValueError(
                f"No contract for dataset {dataset!r}; this lake has: {known_datasets}"
            )
        return contract

    def folder(self, layer: str, name: str) -> Location:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot name a table")
        return Location(self.spark, self.root) / layer / name

    def raw(self, dataset: str) -> Location:
        """Return the location of the dataset's CSV file, or directory of CSVs sharing a header."""
        return self.folder("raw", f"{dataset}.csv")

    def bronze(self, dataset: str) -> Table:
        contract = self.contract(dataset)
        partition_columns = (contract.season_column,) if contract.season_column else ()
        return Table(
            self.folder("bronze", dataset), contract.text_schema, partition_columns
        )

    def silver(self, dataset: str, name: str | None = None) -> Table:
        """Return the dataset's silver table, or table `name` with the same schema and layout."""
        contract = self.contract(dataset)
        return self._keyed(
            self.folder("silver", name or dataset), contract, contract.typed_schema
        )

    def gold(self) -> Table:
        schema = StructType([*self.harvests.typed_schema, *WEATHER_FIELDS])
        return self._keyed(self.folder("gold", self.gold_name), self.harvests, schema)

    def table(self, layer: str, name: str, schema: StructType) -> Table:
        """Return an unpartitioned table in the given layer."""
        return Table(self.folder(layer, name), schema)

    def growing_table(self, layer: str, name: str, schema: StructType) -> Table:
        """Return a table partitioned by arrival date, so a batch touches only its partitions."""
        partition_columns = (period_column_name("received_at", "day"),)
        return Table(
            self.folder(layer, name),
            schema,
            partition_columns,
            ("received_at",),
            "received_at",
        )

    def _keyed(
        self, location: Location, contract: Contract, schema: StructType
    ) -> Table:
        if self.lot_folders and not location.takes_accented_names():
            # Spark would fail to write accented lot partitions and silently skip existing ones.
            raise RuntimeError(
                "Lot codes with accents cannot be folders here; set LC_ALL=C.UTF-8"
            )
        keys = contract.unique_keys
        date_keys = [
            field.name
            for field in contract.fields_of_type("date")
            if field.name in keys
        ][:1]
        series_keys = tuple(key for key in keys if key not in date_keys)
        partition_columns = contract.partition_keys
        if not self.lot_folders and (contract.season_column or date_keys):
            partition_columns = (
                contract.season_column or period_column_name(date_keys[0], self.period),
            )
        if not date_keys:
            return Table(location, schema, partition_columns, sort_by=keys)
        return Table(
            location,
            schema,
            partition_columns,
            (*series_keys, *date_keys),
            date_keys[0],
            daily_series=series_keys,
        )
