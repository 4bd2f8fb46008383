"""The contract model and its loader for TOML, JSON and YAML documents."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import Any, Self

from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from contractlake.functions.parsing import ISO_DATE_FORMAT, find_unsupported_directives

SPARK_TYPES = {"string": StringType(), "numeric": DoubleType(), "date": DateType()}

# Recognized names for the season column. Datasets are reloaded by season.
SEASON_COLUMN_NAMES = ("campana", "campaña")

# Supported delivery frequencies and their period lengths in days. Weeks start on Monday.
PERIOD_DAYS = {"daily": 1, "weekly": 7}

# Allowed keys for each part of a contract document.
_DOCUMENT_KEYS = (
    "name version owner description schema quality plausibility partitioning sla csv"
)
_COLUMN_KEYS = (
    "name type description nullable min max format allowed_values aliases units"
)
_SECTION_KEYS = {
    "quality": "max_null_pct unique_keys date_range",
    "date_range": "min max",
    "partitioning": "keys",
    "sla": "freshness max_delay_hours",
    "csv": "multiline null_values",
}


@dataclass(frozen=True)
class Field:
    """A column definition in a contract.

    Bounds are inclusive and apply to numeric columns only. `aliases` are alternative names for the
    column in the raw file's header. `units` pairs each accepted unit suffix with the factor that
    converts it to the column's canonical unit.
    """

    name: str
    type: str = "string"
    nullable: bool = True
    minimum: float | None = None
    maximum: float | None = None
    date_format: str = ISO_DATE_FORMAT
    allowed_values: tuple[Any, ...] | None = None
    aliases: tuple[str, ...] = ()
    units: tuple[tuple[str, float], ...] = ()

    @classmethod
    def from_document(cls, entry: Mapping[str, Any]) -> Self:
        _reject_unknown_keys(entry, _COLUMN_KEYS, f"Column {entry.get('name')!r}")
        allowed = entry.get("allowed_values")
        field = cls(
            name=entry["name"],
            type=entry["type"],
            nullable=entry.get("nullable", True),
            minimum=entry.get("min"),
            maximum=entry.get("max"),
            date_format=entry.get("format", ISO_DATE_FORMAT),
            allowed_values=None if allowed is None else tuple(allowed),
            aliases=tuple(entry.get("aliases", ())),
            units=tuple(entry.get("units", {}).items()),
        )
        if field.type not in SPARK_TYPES:
            raise ValueError(
                f"Column {field.name!r} has the unknown type {field.type!r}"
            )
        if unsupported := find_unsupported_directives(field.date_format):
            raise ValueError(
                f"Column {field.name!r} uses unsupported date directives {unsupported}"
            )
        return field


@dataclass(frozen=True)
class Contract:
    """A dataset's schema, quality thresholds, partitioning and delivery SLA.

    Omitting a threshold disables its check. Documents with unknown keys are rejected so that a
    typo cannot silently disable a check.

    Attributes:
        plausibility: Named cross-column SQL conditions that each typed row should satisfy.
        multiline: Whether quoted fields in the raw file may contain line breaks.
        null_values: Strings in the raw file that represent null.
    """

    name: str
    fields: tuple[Field, ...]
    max_null_pct: float | None = None
    unique_keys: tuple[str, ...] = ()
    date_range: tuple[date, date] | None = None
    plausibility: tuple[tuple[str, str], ...] = ()
    partition_keys: tuple[str, ...] = ()
    freshness: str = "daily"
    max_delay_hours: int | None = None
    multiline: bool = False
    null_values: tuple[str, ...] = ()
    version: str | None = None
    owner: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        if self.freshness not in list(PERIOD_DAYS):
            raise ValueError(
                f"The freshness {self.freshness!r} is not among {list(PERIOD_DAYS)}"
            )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        _reject_unknown_keys(document, _DOCUMENT_KEYS, "The contract")
        quality, sla, csv = (
            _get_section(document, name) for name in ("quality", "sla", "csv")
        )
        bounds = _get_section(quality, "date_range")
        return cls(
            name=document.get("name", "unknown"),
            fields=tuple(map(Field.from_document, document["schema"])),
            max_null_pct=quality.get("max_null_pct"),
            unique_keys=tuple(quality.get("unique_keys", ())),
            date_range=(
                (_as_date(bounds["min"]), _as_date(bounds["max"])) if bounds else None
            ),
            plausibility=tuple(document.get("plausibility", {}).items()),
            partition_keys=tuple(
                _get_section(document, "partitioning").get("keys", ())
            ),
            freshness=sla.get("freshness", "daily"),
            max_delay_hours=sla.get("max_delay_hours"),
            multiline=csv.get("multiline", False),
            null_values=tuple(csv.get("null_values", ())),
            version=document.get("version"),
            owner=document.get("owner"),
            description=document.get("description"),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The declared columns that are not part of the unique key."""
        return [name for name in self.columns if name not in self.unique_keys]

    @property
    def period_days(self) -> int:
        return PERIOD_DAYS[self.freshness]

    @property
    def season_column(self) -> str | None:
        return season_column(self.columns)

    @property
    def replaced_by(self) -> tuple[str, ...]:
        """The season and partition columns that scope an overwrite, so it never crosses seasons."""
        season_keys = [self.season_column] if self.season_column else []
        return tuple(dict.fromkeys([*season_keys, *self.partition_keys]))

    @property
    def date_field(self) -> Field:
        """The first date column, used as the row's event date."""
        return self.fields_of_type("date")[0]

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def typed_schema(self) -> StructType:
        return StructType(
            [StructField(f.name, SPARK_TYPES[f.type]) for f in self.fields]
        )

    def fields_of_type(self, type_name: str) -> list[Field]:
        return [field for field in self.fields if field.type == type_name]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def declared_names(self, header: Sequence[str]) -> list[str]:
        """Resolve each header alias to its declared name, unless that name is already present."""
        names = list(header)
        for field in self.fields:
            for alias in field.aliases:
                if alias in names and field.name not in names:
                    names[names.index(alias)] = field.name
        return names


def season_column(columns: Sequence[str]) -> str | None:
    """Return the name of the season column in `columns`, or None if there is none."""
    return next((name for name in SEASON_COLUMN_NAMES if name in columns), None)


def load_contract(path: str | Path) -> Contract:
    """Load a contract from a .toml, .json or .yaml file. YAML requires PyYAML."""
    path = Path(path)
    readers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _read_yaml,
        ".yml": _read_yaml,
    }
    if path.suffix not in readers:
        raise ValueError(
            f"A contract document must end in one of {sorted(readers)}: {path}"
        )
    return Contract.from_document(
        readers[path.suffix](path.read_text(encoding="utf-8"))
    )


def _get_section(parent: Mapping[str, Any], name: str) -> Mapping[str, Any]:
    section = parent.get(name) or {}
    _reject_unknown_keys(section, _SECTION_KEYS[name], f"The section {name!r}")
    return section


def _reject_unknown_keys(
    entries: Mapping[str, Any], allowed: str, context: str
) -> None:
    if unknown := [key for key in entries if key not in allowed.split()]:
        raise ValueError(
            f"{context} has the unknown keys {unknown}; it may have {allowed.split()}"
        )


def _read_yaml(text: str) -> Mapping[str, Any]:
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a YAML contract needs the PyYAML package") from error
    return yaml.safe_load(text)


def _as_date(value: date | str) -> date:
    return date.fromisoformat(str(value))
