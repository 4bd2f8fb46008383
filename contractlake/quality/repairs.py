"""Suggest repairs for invalid values.

Repairs are never applied: only the sender can resolve an ambiguous value such as 05/03/2024.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    get,
    length,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    translate,
    trim,
    when,
)

from contractlake.contracts import Contract, Field
from contractlake.functions.columns import any_of, build_struct
from contractlake.functions.parsing import format_date, parse_date, to_number
from contractlake.operators.rules import ParsedTable

_REPAIRABLE_RULES = ("invalid_type", "invalid_date", "invalid_values")

# Match at most two decimals: a comma followed by three digits could be a thousands separator.
_DECIMAL_COMMA_PATTERN = r"\A([+-]?\d+,\d\d?)\z"
_NUMBER_WITH_UNIT_PATTERN = r"\A([+-]?\d+(?:\.\d+|,\d\d?)?) *([^\d ].*)\z"
_LENIENT_DATE_PATTERN = r"\A(\d{4}-\d\d?-\d\d?)(?:[ T]\d\d:\d\d(?::\d\d)?)?\z"


def propose_repairs(raw_df: DataFrame, contract: Contract) -> DataFrame:
    """Return each distinct repairable invalid value with its row count and proposed repair.

    `fault` is the error type, and `proposed_value` is a string that satisfies the column's type,
    bounds or allowed values. Only units declared in the contract are converted. Spelling repairs
    cover differences in case and accents, or an edit distance of one. Repairs are evaluated on
    distinct values only.
    """
    parsed = ParsedTable(raw_df, contract.fields)
    violations_df = parsed.offences(
        [r for r in parsed.value_rules() if r.name in _REPAIRABLE_RULES]
    )
    counts_df = violations_df.groupBy("column_name", "bad_value").agg(
        count("*").alias("row_count")
    )
    repairs = [
        when(
            (col("column_name") == field.name) & proposal.isNotNull(),
            build_struct(fault=fault, proposed_value=proposal),
        )
        for field in parsed.fields
        for fault, proposal in _repair_candidates(trim("bad_value"), field).items()
    ]
    first_repair = coalesce(
        *repairs, lit(None).cast("struct<fault: string, proposed_value: string>")
    )
    repairable_df = counts_df.withColumn("repair", first_repair).filter(
        col("repair").isNotNull()
    )
    return repairable_df.select(*counts_df.columns, "repair.*")


def _repair_candidates(text: Column, field: Field) -> dict[str, Column]:
    """Map each error type to an expression for the repaired value, or null if none is valid."""
    if field.allowed_values is not None:
        return {
            "spelling": _closest_allowed_value(
                text, list(map(str, field.allowed_values))
            )
        }
    if field.type == "numeric":
        numbers = {
            "decimal_comma": _extract_number(text, _DECIMAL_COMMA_PATTERN),
            "unit": _convert_units(text, field),
        }
        return {
            fault: _null_if_out_of_bounds(number_text, field)
            for fault, number_text in numbers.items()
        }
    if field.type == "date":
        dates = {
            "year_first": regexp_extract(text, _LENIENT_DATE_PATTERN, 1).try_cast(
                "date"
            ),
            "day_first": parse_date(text, "%d/%m/%Y"),
        }
        return {
            fault: format_date(date, field.date_format) for fault, date in dates.items()
        }
    return {}


def _closest_allowed_value(text: Column, allowed_values: list[str]) -> Column:
    """Return the unique match ignoring case and accents, else the unique match within one edit."""
    values = lit(allowed_values).cast("array<string>")
    collation_matches = F.filter(
        values, lambda value: collate(text, "UNICODE_CI_AI") == value
    )
    # Skip fuzzy matching for codes of up to three characters, where one edit is a different code.
    long_values = F.filter(values, lambda value: length(value) > 3)
    fuzzy_matches = F.filter(
        long_values, lambda value: levenshtein(lower(text), lower(value)) <= 1
    )
    return coalesce(
        *[
            when(size(matches) == 1, get(matches, 0))
            for matches in (collation_matches, fuzzy_matches)
        ]
    )


def _convert_units(text: Column, field: Field) -> Column:
    unit = regexp_extract(text, _NUMBER_WITH_UNIT_PATTERN, 2)
    factors = [
        when(unit == name, lit(Decimal(str(factor)))) for name, factor in field.units
    ]
    number = _extract_number(text, _NUMBER_WITH_UNIT_PATTERN).try_cast("decimal(18,6)")
    converted = (number * coalesce(*factors, lit(None).cast("int"))).try_cast(
        "decimal(24,6)"
    )
    return regexp_replace(converted.cast("string"), r"\.?0+\z", "")


def _extract_number(text: Column, pattern: str) -> Column:
    return translate(regexp_extract(text, pattern, 1), ",", ".")


def _null_if_out_of_bounds(number_text: Column, field: Field) -> Column:
    number = to_number(number_text)
    out_of_bounds = any_of([number < lit(field.minimum), number > lit(field.maximum)])
    return when(number.isNotNull() & ~out_of_bounds, number_text)
