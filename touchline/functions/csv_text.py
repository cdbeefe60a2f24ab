"""Strict parsing and type casting of individual CSV lines.

Spark's CSV reader repairs stray quotes and trims numbers, which hides malformed records. These
expressions detect them by validating each line against exact patterns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

ID_PATTERN = r"[0-9]{1,18}(?:\.0)?"
DECIMAL_PATTERN = r"[0-9]++(?:\.[0-9]++)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches the regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the line is malformed.

    A valid field either has no double quotes, or is quoted with inner quotes escaped by doubling.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(line, f"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"), fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape its inner quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(field: Column) -> Column:
    """Unquote a raw field, returning null for quoted or unquoted null markers."""
    null_values = [*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS)]
    return F.when(~field.isin(null_values), unquote_field(field))


def as_id(text: Column) -> Column:
    """Cast up to 18 digits with an optional ``.0`` suffix to bigint; return null if invalid."""
    return F.when(
        is_full_match(text, ID_PATTERN),
        F.substring_index(text, ".", 1).try_cast("long"),
    )


def as_measure(text: Column) -> Column:
    """Cast an unsigned decimal string to double; return null if invalid."""
    return F.when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def as_time(text: Column) -> Column:
    """Cast a date with an optional time to ``timestamp_ntz``; return null if invalid."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
