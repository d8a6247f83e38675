"""Small value rules shared by the layers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL, so that COALESCE and NULL tests see a missing number."""
    return F.nanvl(value, F.lit(None).cast("double"))


# Every character with Unicode's White_Space property, no-break spaces included.
UNICODE_SPACE = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_space(text: Column) -> Column:
    """The text without any Unicode white space around it."""
    return F.regexp_replace(text, rf"\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def utc_date(timestamp: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / F.lit(86400)).cast("int"))
