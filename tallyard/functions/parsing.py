"""Parse numbers and timestamps from untrusted text. Malformed values become null and never raise.

Input is validated against a regex before each cast. This makes the result independent of the
session's ANSI mode and avoids the exception that Spark raises internally for every failed cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
PADDED_NUMBER_PATTERN = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]*+)?\s*+\z"
PADDED_FRACTION_PATTERN = r"\A\s*+[+-]?\.[0-9]++\s*+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Strictly parse an optionally signed integer; return null if it overflows ``data_type``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and at most one decimal point as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def slot_count(text: Column) -> Column:
    """Parse a sensor count as a 32-bit integer, trimming whitespace and truncating decimals.

    " 7", "+7", "07" and "7.5" give 7; "", "7x", "1e3" and "4294967295" give null.
    """
    # Fast path: nearly all values are one or two digits, and comparisons are far cheaper than regex.
    is_short = (F.octet_length(text) <= 2) & text.between("0", "99")
    return (
        F.when(
            is_short & F.substring(text, -1, 1).between("0", "9"), text.try_cast("int")
        )
        .when(
            text.rlike(PADDED_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast("int"),
        )
        .when(text.rlike(PADDED_FRACTION_PATTERN), 0)
    )


def clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def typed(text: Column, data_type: str) -> Column:
    """Strictly parse text as ``string``, ``int``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return whole_number(text, data_type)
        case "double":
            return parse_decimal(text)
        case "timestamp_ntz":
            return clock_time(text)
    raise ValueError(f"cannot read text as {data_type}")


def get_field(fields: Column, index: int) -> Column:
    """Return the field at a zero-based ``index`` of a split line, or null if empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))
