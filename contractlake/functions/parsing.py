"""Parsing rules for nulls, numbers and dates. Malformed input yields null and never fails a job.

Spark's `try_` functions throw and catch an exception for every invalid value, which is many times
slower than parsing a valid one. The most common invalid inputs are therefore filtered out first.
"""

import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, try_to_date, when

ISO_DATE_FORMAT = "%Y-%m-%d"

# Maps each strftime directive to its Spark datetime pattern and a validation regex.
_DIRECTIVES = {
    "%Y": ("yyyy", r"(?!0000)\d{4}"),
    "%y": ("yy", r"\d\d"),
    "%m": ("MM", r"\d\d"),
    "%b": ("MMM", r"[A-Za-z]{3}"),
    "%B": ("MMMM", r"[A-Za-z]+"),
    "%d": ("dd", r"\d\d"),
    "%j": ("DDD", r"\d{3}"),
    "%H": ("HH", r"\d\d"),
    "%M": ("mm", r"\d\d"),
    "%S": ("ss", r"\d\d"),
}


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse decimal text as a double, ignoring surrounding whitespace. NaN and 12,5 yield null."""
    # Digits, signs and whitespace all sort before the first letter of NA, null or an error string.
    return as_double(when((text != "") & (text < "A") & ~text.contains(","), text))


def as_double(value: Column) -> Column:
    """Cast a value to double, returning null for NaN or a failed cast."""
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same representation.
    return nanvl(value.try_cast("double"), lit(None)) + 0.0


def is_nan_string(text: Column) -> Column:
    return text.rlike(r"(?i)\A\s*nan\s*\z")


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse a valid date that exactly matches the strftime format; otherwise return null."""
    format_regex = "".join(
        (
            _DIRECTIVES[token][1]
            if token in _DIRECTIVES
            else re.escape(token.replace("%%", "%"))
        )
        for token in _tokenize_format(date_format)
    )
    if date_format == ISO_DATE_FORMAT:
        parsed_date = text.try_cast("date")
    else:
        parsed_date = try_to_date(text, _to_spark_pattern(date_format))
    return when(text.rlike(rf"\A{format_regex}\z"), parsed_date)


def format_date(date: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Format a date using a strftime format."""
    return F.date_format(date, _to_spark_pattern(date_format))


def find_unsupported_directives(date_format: str) -> list[str]:
    """Return the directives that `parse_date` does not support and would treat as literal text."""
    directives = [
        token for token in _tokenize_format(date_format) if token.startswith("%")
    ]
    return [token for token in directives if token != "%%" and token not in _DIRECTIVES]


def _tokenize_format(date_format: str) -> list[str]:
    return re.findall(r"%.|.", date_format, flags=re.DOTALL)


def _to_spark_pattern(date_format: str) -> str:
    pattern = ""
    for is_directive, tokens in groupby(
        _tokenize_format(date_format), lambda token: token in _DIRECTIVES
    ):
        if is_directive:
            pattern += "".join(_DIRECTIVES[token][0] for token in tokens)
        else:
            literal = "".join(tokens).replace("%%", "%").replace("'", "''")
            pattern += f"'{literal}'" if literal.strip("'") else literal
    return pattern
