"""A contract's row-level rules as Spark expressions.

Cleaning, validation, quarantine and monitoring all share these definitions, so they evaluate every
row consistently.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from numbers import Number
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    inline,
    isnan,
    lit,
    when,
)

from contractlake.contracts import Contract, Field
from contractlake.functions.clock import utc_day
from contractlake.functions.columns import any_of, column, build_struct
from contractlake.functions.parsing import (
    as_double,
    null_if_empty,
    is_nan_string,
    parse_date,
    to_number,
)

_FLOAT_TYPES = ("float", "double")


class Rule(NamedTuple):
    """A rule on one column. `broken` is true for violating rows, and false or null otherwise."""

    name: str
    column: str
    broken: Column


def normalize_nulls(table: DataFrame) -> DataFrame:
    """Replace empty strings and floating-point NaN with nulls."""
    return table.select(
        *[_normalize_column_nulls(name, dtype) for name, dtype in table.dtypes]
    )


class ParsedTable:
    """A table with its declared numeric and date columns parsed alongside the raw values.

    `rows` holds the table's columns as returned by `normalize_nulls`, plus internal columns used by
    `value` and the rules. Fields missing from the table produce no rules.
    """

    def __init__(self, table: DataFrame, fields: Iterable[Field]):
        self._kinds = dict(table.dtypes)
        self.columns = table.columns
        self.fields = [field for field in fields if field.name in self._kinds]
        parsed_cols = {
            _parsed_column_name(field): self._parse(field)
            for field in self.fields
            if field.type in ("numeric", "date")
        }
        for field in self.fields:
            if self._kinds[field.name] in _FLOAT_TYPES:
                parsed_cols[f"_nan {field.name}"] = isnan(column(field.name))
        # A single-row generator stops Catalyst from inlining the parse expressions into every
        # filter that uses them, which would parse each value three or four times.
        generator_cols = (
            [inline(array(build_struct(**parsed_cols)))] if parsed_cols else []
        )
        self.rows = table.select(
            *[
                _normalize_column_nulls(*name_and_dtype)
                for name_and_dtype in table.dtypes
            ],
            *generator_cols,
        )

    def value(self, field: Field) -> Column:
        """Return the field as its declared type, or null where the raw value cannot be parsed."""
        is_parsed = field.type in ("numeric", "date")
        return column(_parsed_column_name(field)) if is_parsed else _as_text(field.name)

    def typed_columns(self) -> list[Column]:
        """Return all columns, with declared ones converted to their contract types."""
        typed_cols = {field.name: self.value(field) for field in self.fields}
        return [typed_cols.get(name, column(name)).alias(name) for name in self.columns]

    def row_rules(self) -> list[Rule]:
        """Return all row-level validation rules."""
        return [rule for field in self.fields for rule in self.rules_of(field)]

    def value_rules(self) -> list[Rule]:
        """Return the row-level rules that apply to non-null values."""
        return [rule for rule in self.row_rules() if rule.name != "unexpected_nulls"]

    def rules_of(self, field: Field) -> list[Rule]:
        """Return a field's row-level rules, skipping the type check if it is already typed."""
        raw, value = column(field.name), self.value(field)
        violations = {}
        if not field.nullable:
            violations["unexpected_nulls"] = raw.isNull()
        if field.type in ("numeric", "date") and not self._is_typed(field):
            name = "invalid_type" if field.type == "numeric" else "invalid_date"
            violations[name] = value.isNull() & raw.isNotNull()
        if field.type == "numeric" and field.minimum is not None:
            violations["below_min"] = value < field.minimum
        if field.type == "numeric" and field.maximum is not None:
            violations["above_max"] = value > field.maximum
        if field.allowed_values is not None:
            violations["invalid_values"] = raw.isNotNull() & ~_is_allowed_value(
                raw, field.allowed_values
            )
        return [
            Rule(name, field.name, condition) for name, condition in violations.items()
        ]

    def date_range_rules(self, date_range: tuple[date, date] | None) -> list[Rule]:
        """Return a rule per date column flagging valid dates outside the inclusive range, if set."""
        return [
            Rule("date_range", field.name, ~self.value(field).between(*date_range))
            for field in self.fields
            if field.type == "date" and date_range
        ]

    def drop_rules(self, contract: Contract) -> list[Rule]:
        """Return the rules that cause a row to be dropped, most fundamental first.

        A row must have a season and valid required dates. Numeric fields with both a minimum and a
        maximum must be in range, and NaN is out of range. Less severe errors are left to validation.
        """
        rules = []
        if contract.season_column in self.columns:
            season_col = contract.season_column
            rules.append(Rule("no_season", season_col, column(season_col).isNull()))
        for field in self.fields:
            if field.type == "date" and not field.nullable:
                rules.append(
                    Rule("missing_date", field.name, column(field.name).isNull())
                )
                rules.append(
                    Rule("invalid_date", field.name, self.value(field).isNull())
                )
        for field in self.fields:
            if field.type == "numeric" and None not in (field.minimum, field.maximum):
                in_bounds = self.value(field).between(field.minimum, field.maximum)
                out_of_bounds = coalesce(~in_bounds, self._is_nan(field))
                rules.append(Rule("out_of_bounds", field.name, out_of_bounds))
        return rules

    def offences(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each row once per violated rule, with `rule_name`, `column_name` and `bad_value`."""
        violations = [
            when(
                is_violated,
                build_struct(
                    rule_name=name, column_name=col_name, bad_value=_as_text(col_name)
                ),
            )
            for name, col_name, is_violated in rules
        ]
        violations_type = (
            "array<struct<rule_name: string, column_name: string, bad_value: string>>"
        )
        invalid_df = self.rows.filter(any_of(rule.broken for rule in rules))
        return invalid_df.select(
            inline(array_compact(array(*violations).cast(violations_type))),
            *map(column, self.columns),
        )

    def _is_typed(self, field: Field) -> bool:
        numeric_types = (
            "tinyint",
            "smallint",
            "int",
            "bigint",
            "decimal",
            *_FLOAT_TYPES,
        )
        expected_types = (
            numeric_types
            if field.type == "numeric"
            else ("date", "timestamp", "timestamp_ntz")
        )
        return self._kinds[field.name].partition("(")[0] in expected_types

    def _parse(self, field: Field) -> Column:
        if not self._is_typed(field):
            text = _as_text(field.name)
            return (
                to_number(text)
                if field.type == "numeric"
                else parse_date(text, field.date_format)
            )
        raw = column(field.name)
        if field.type == "numeric":
            return as_double(raw)
        return (
            utc_day(raw) if self._kinds[field.name] == "timestamp" else raw.cast("date")
        )

    def _is_nan(self, field: Field) -> Column:
        if self._kinds[field.name] in _FLOAT_TYPES:
            return column(f"_nan {field.name}")
        return is_nan_string(_as_text(field.name))


def _parsed_column_name(field: Field) -> str:
    """Return the parsed column's name, shared across contracts that parse the field identically."""
    # Hex-encode the format: column names are case-insensitive, so %y and %Y would collide.
    return f"_{field.type} {field.date_format.encode().hex()} {field.name}"


def _as_text(name: str) -> Column:
    return column(name).cast("string")


def _normalize_column_nulls(name: str, dtype: str) -> Column:
    value = column(name)
    if dtype == "string":
        return null_if_empty(value).alias(name)
    return when(~isnan(value), value).alias(name) if dtype in _FLOAT_TYPES else value


def _is_allowed_value(raw: Column, allowed: Sequence[object]) -> Column:
    """Check membership in `allowed`, comparing numbers numerically and the rest as exact strings."""
    numbers = [float(value) for value in allowed if _is_number(value)]
    strings = [
        lit(v).cast("string") for v in allowed if v is not None and not _is_number(v)
    ]
    comparisons = (
        (raw.cast("string"), strings),
        (to_number(raw.cast("string")), numbers),
    )
    return any_of(value.isin(choices) for value, choices in comparisons if choices)


def _is_number(value: object) -> bool:
    return isinstance(value, Number) and not isinstance(value, bool)
