"""Column expressions for parsing numbers and dates from scraped text.

Spark's casts are too lenient (they accept ``1d``, ``inf`` and ``2021-8``), so input is validated with a regex.
Invalid input yields null, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    substring_index,
    unix_micros,
    when,
)

from touchline.functions.dates import ISO_LAYOUT, parse_date

_NUMBER_PATTERN = r"^ *-?[0-9]{1,9}(\.[0-9]+)? *\z"


def is_numeric(col_name: str) -> Column:
    """Check whether the string is a plain decimal number. Returns false for null."""
    return coalesce(col(col_name).rlike(_NUMBER_PATTERN), lit(False))


def to_number(col_name: str) -> Column:
    return when(is_numeric(col_name), col(col_name).try_cast("double"))


def to_integer(col_name: str) -> Column:
    """Parse an integer, truncating toward zero. The fraction is dropped before casting to avoid rounding up."""
    return when(is_numeric(col_name), substring_index(col_name, ".", 1).try_cast("int"))


def to_count(col_name: str) -> Column:
    """Parse like ``to_integer``, defaulting to 0 for missing or invalid values."""
    return coalesce_zero(to_integer(col_name))


def to_date(col_name: str, date_format: str = ISO_LAYOUT) -> Column:
    """Parse a valid calendar date that exactly matches ``date_format``."""
    return parse_date(col(col_name), date_format)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def add_as_long(left: str, right: str) -> Column:
    """Add two int columns as longs to avoid overflow. Returns null if either is null."""
    return col(left).cast("long") + col(right)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for every bigint."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(unix_micros(timestamp), bucket_seconds * 1_000_000)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, 24 * 60 * 60).cast("int"))


def rounded_ratio(total: str, count: str) -> Column:
    """Divide an integer total by a count, rounding half away from zero to two decimals. Null if the count is 0.

    Uses integer arithmetic because a mean such as 201/200 cannot be represented exactly as a double.
    """
    divisor = nullif(col(count), lit(0))
    hundredths = call_function(
        "div", F.abs(total).cast("decimal(30,0)") * 200 + divisor, divisor * 2
    )
    return when(col(total) < 0, -hundredths).otherwise(hundredths) / 100
