"""Wall-clock time expressions, independent of the session time zone and daylight saving time."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabshare.functions.numeric import as_column

MICROS_PER_SECOND = 1_000_000

# Default prefix of monthly file names. Jobs can override it.
FILE_PREFIX = "trips_"

_ISO_TIMESTAMP_PATTERN = r"^\s*\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?\s*\z"
_MONTH_SUFFIX_PATTERN = r"([0-9]{4})-(0[1-9]|1[0-2])\.parquet"


def parse_time(value: Column | str) -> Column:
    """Parse an ISO timestamp (space or 'T' separator) as ``timestamp_ntz``, or null if invalid.

    A column that already holds timestamps keeps its wall-clock value.
    """
    text = as_column(value).cast("string")
    # The cast alone also accepts truncated formats. Checking the length and separators rules those
    # out, so nearly all rows skip the regex, which is more expensive than the cast.
    is_standard = F.substring(text, 5, 1) == "-"
    is_standard &= (F.octet_length(text) == 19) & (F.substring(text, 17, 1) == ":")
    is_standard &= F.ascii(F.substring(text, 19, 1)).between(ord("0"), ord("9"))
    return F.when(
        is_standard | text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def calendar_date(timestamp: Column | str) -> Column:
    """Return the date of a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(timestamp)


def month_label(date: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.substring(as_column(date).cast("string"), 1, 7)


def truncate_to_minute(value: Column | str) -> Column:
    """Return a valid timestamp as a string without seconds. The strings sort chronologically."""
    return F.substring_index(as_column(value).cast("string"), ":", 2)


def wall_clock_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, treating every day as 24 hours."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def time_bucket_start(micros: Column | str, width: int) -> Column:
    """Return the start of the bucket of ``width`` microseconds that contains ``micros``."""
    return as_column(micros) - F.pmod(micros, F.lit(width))


def monthly_file_name(year: int, month: int, prefix: str = FILE_PREFIX) -> str:
    """Return the source file name for the given month."""
    return f"{prefix}{year:04d}-{month:02d}.parquet"


def parse_file_month(name: str, prefix: str = FILE_PREFIX) -> tuple[int, int] | None:
    """Parse the year and month from ``prefix`` + 'YYYY-MM.parquet'; return None for other names."""
    match = re.fullmatch(re.escape(prefix) + _MONTH_SUFFIX_PATTERN, name)
    return match and (int(match[1]), int(match[2]))


def file_month_columns(
    file_name: Column | str = "file_name", prefix: str = FILE_PREFIX
) -> dict[str, Column]:
    """Return ``file_year`` and ``file_month`` columns, parsed as in ``parse_file_month``."""
    pattern = rf"^{re.escape(prefix)}{_MONTH_SUFFIX_PATTERN}\z"
    return {
        "file_year": F.regexp_extract(file_name, pattern, 1).try_cast("int"),
        "file_month": F.regexp_extract(file_name, pattern, 2).try_cast("int"),
    }
