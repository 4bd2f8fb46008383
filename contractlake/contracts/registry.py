"""Table-backed contract registry, with one row per version and one per declared column."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from contractlake.contracts.model import Contract, Field
from contractlake.functions.parsing import ISO_DATE_FORMAT


@dataclass(frozen=True)
class StoredContract:
    """A registered contract version. `column_ids` is in the same order as `contract.fields`."""

    contract_id: int
    contract: Contract
    column_ids: tuple[int, ...]


def read_registry(
    versions: DataFrame, columns: DataFrame, datasets: Collection[str]
) -> list[StoredContract]:
    """Return all contract versions for `datasets`, oldest first, each named after its dataset.

    Collecting to the driver is safe: contracts are configuration compiled into a query plan, and
    do not grow with data volume.
    """
    version_rows = sorted(
        versions.filter(col("dataset").isin(*datasets)).collect(),
        key=lambda row: row.contract_id,
    )
    matching_columns = columns.filter(
        col("contract_id").isin([row.contract_id for row in version_rows])
    )
    columns_by_contract = defaultdict(list)
    for row in sorted(matching_columns.collect(), key=lambda row: row.column_id):
        columns_by_contract[row.contract_id].append(row)
    return [
        _build_stored_contract(version, columns_by_contract[version.contract_id])
        for version in version_rows
    ]


def _build_stored_contract(version: Row, columns: list[Row]) -> StoredContract:
    date_range = (version.min_date, version.max_date)
    contract = Contract(
        name=version.dataset,
        version=version.version_label,
        fields=tuple(map(_field_from_row, columns)),
        max_null_pct=version.max_null_pct,
        unique_keys=tuple(dict.fromkeys(version.unique_keys or ())),
        date_range=date_range if all(date_range) else None,
    )
    return StoredContract(
        version.contract_id, contract, tuple(row.column_id for row in columns)
    )


def _field_from_row(row: Row) -> Field:
    return Field(
        name=row.column_name,
        type=row.column_type,
        nullable=row.is_nullable is not False,
        minimum=row.min_value,
        maximum=row.max_value,
        date_format=row.date_pattern or ISO_DATE_FORMAT,
        allowed_values=(
            None if row.allowed_values is None else tuple(row.allowed_values)
        ),
    )
