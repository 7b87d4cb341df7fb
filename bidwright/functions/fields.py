"""Strict CSV field parsing.

Spark's CSV reader silently repairs malformed quoting, and its casts accept values such as `1d` or
`2024-7`. Exports need strict validation so that malformed lines can be quarantined.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.functions.numeric import finite_or_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INFINITY_PATTERN = r"(?i)\A *+[+-]?+inf(?:inity)?+ *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, or return null if its quoting is malformed.

    Enclosing quotes are removed. Doubled quotes stay escaped until `unescape` is applied, which
    avoids that cost for unused fields.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by `split_record`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def empty_to_null(field: Column) -> Column:
    """Return the unescaped field without trimming it, or null if it is empty."""
    return F.when(field != "", unescape(field))


def as_date(field: Column) -> Column:
    """Parse a yyyy-mm-dd date, returning null if it is invalid."""
    return F.when(field.rlike(_ISO_DATE_PATTERN), field.try_cast("date"))


def is_integer(field: Column) -> Column:
    """Check whether the field is an optionally signed integer that fits in 64 bits."""
    return field.rlike(_INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()


def is_finite_number(field: Column) -> Column:
    """Check whether `as_finite_number` can parse the field."""
    return field.rlike(_DECIMAL_PATTERN) & (F.abs(field.try_cast("double")) < math.inf)


def as_finite_number(field: Column) -> Column:
    """Parse a finite decimal (sign, exponent and surrounding spaces allowed), or return null."""
    return finite_or_null(
        F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))
    )


def as_number(field: Column) -> Column:
    """Parse a decimal or an optionally signed `inf` or `infinity`, or return null."""
    infinity = F.when(field.contains("-"), -math.inf).otherwise(math.inf)
    return F.when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double")).when(
        field.rlike(_INFINITY_PATTERN), infinity
    )
