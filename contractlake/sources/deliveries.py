"""Readers for source tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from contractlake.contracts import WEATHER, Contract
from contractlake.contracts.registry import StoredContract, read_registry
from contractlake.operators.cleaning import ENVELOPE_FIELDS, clean
from contractlake.sources.files import Location
from contractlake.sources.uploads import UPLOAD_SCHEMA


def feed_schema(contract: Contract) -> StructType:
    return StructType([*ENVELOPE_FIELDS, *contract.text_schema])


@dataclass(frozen=True)
class Deliveries:
    """Batch and streaming access to the tables delivered by the field systems.

    Each dataset has an extract of raw string rows and a feed of later messages. `csv_files` holds
    uploaded files, and `contract_versions` and `contract_columns` hold the stored contracts.
    If `files_per_batch` is set, streams read at most that many new files per micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def table(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return self.spark.read.load(self._pattern(f"{name}.parquet"), "parquet", schema)

    def extract(self, contract: Contract) -> DataFrame:
        return self.table(f"{contract.name}_extract")

    def clean(self, contract: Contract) -> DataFrame:
        """Return the typed, filtered and deduplicated extract for all seasons."""
        return clean(
            self.table(f"{contract.name}_extract", contract.text_schema), contract
        )

    def weather_in_range(self) -> DataFrame:
        """Return cleaned weather data within the contract's date range."""
        return self.clean(WEATHER).filter(col("fecha").between(*WEATHER.date_range))

    def weather_series(self) -> DataFrame:
        """Return the `weather_in_range` rows with a non-null lot.

        The result has at most one row per lot and day, and spans only a few years.
        """
        return self.weather_in_range().filter(col("lote").isNotNull())

    def feed(self, contract: Contract) -> DataFrame:
        return self.table(f"{contract.name}_feed", feed_schema(contract))

    def feed_stream(self, contract: Contract) -> DataFrame:
        return self._stream(f"{contract.name}_feed", feed_schema(contract))

    def uploads(self) -> DataFrame:
        return self.table("csv_files", UPLOAD_SCHEMA)

    def upload_stream(self) -> DataFrame:
        return self._stream("csv_files", UPLOAD_SCHEMA)

    def stored_contracts(self, *datasets: str) -> list[StoredContract]:
        versions_df = self.table("contract_versions")
        columns_df = self.table("contract_columns")
        return read_registry(versions_df, columns_df, datasets)

    def _pattern(self, name: str) -> str:
        return f"{Location(self.spark, self.folder).pattern}/{name}"

    def _stream(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(self._pattern(f"{{{name}.parquet}}"))
