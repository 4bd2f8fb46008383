"""Functions for splitting CSV text stored in a column.

`from_csv` requires one schema for all rows and does not expose a line's field count, so it cannot
parse files that each have their own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    trim,
    when,
)

# Matches a comma followed by a quoted field (contents in group 1) or an unquoted field (group 2).
_FIELD_PATTERN = r',(?:"((?:[^"]|"")*+)"(?=,|\z)|([^,]*))'


def split_lines(content: Column) -> Column:
    """Split file content into lines, dropping a leading byte order mark and blank lines."""
    lines = split(regexp_replace(content, r"\A\uFEFF", ""), r"\r?\n")
    return F.filter(lines, lambda line: trim(line) != "")


def first_line(content: Column) -> Column:
    """Return the first line `split_lines` would produce, or null, without splitting the rest."""
    line = regexp_extract(
        content, r"\A\uFEFF?+(?: *+\r?\n)*+(?! *\z)([^\n]*?)(?:\r?\n|\z)", 1
    )
    return nullif(line, lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, removing any enclosing double quotes.

    Quoted fields may contain commas. A doubled quote is unescaped to one quote.
    """
    # A line contains no newlines, so a newline is a safe delimiter for the unquoted fields.
    # Unquoting each field separately would need a lambda, which Spark codegen does not support.
    newline_delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))
