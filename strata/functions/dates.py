"""Order date rules: spreadsheet serials, text dates and type-directed dispatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import utc_date

# Day zero of spreadsheet serial dates.
SERIAL_ORIGIN = "1899-12-30"
# Serials outside [SERIAL_MIN, SERIAL_MAX) have no date: the range a
# nanosecond-precision datetime can hold (1677-09-22 to 2262-04-11).
SERIAL_MIN = -81182
SERIAL_MAX = 132321

# Accepted text date forms, tried in this order: the whole text (after
# surrounding white space) must match the pattern and name a real date.
TEXT_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)

_SURROUNDING_SPACE = r"^\s+|\s+$"


def serial_to_date(serial: Column) -> Column:
    """floor(serial) days after 1899-12-30 inside the valid range, else NULL."""
    value = serial.cast("double")
    valid = (value.isNotNull() & ~F.isnan(value)
             & (value >= F.lit(SERIAL_MIN)) & (value < F.lit(SERIAL_MAX)))
    return F.when(valid, F.date_add(F.lit(SERIAL_ORIGIN).cast("date"),
                                    F.floor(value).cast("int")))


def text_to_date(text: Column, formats=TEXT_DATE_FORMATS) -> Column:
    """The first format the trimmed text matches and that names a real date."""
    trimmed = F.regexp_replace(text, _SURROUNDING_SPACE, "")
    parsed = []
    for pattern, spark_format in formats:
        if "H" in spark_format:
            value = F.to_date(F.try_to_timestamp(trimmed, F.lit(spark_format)))
        else:
            value = F.try_to_date(trimmed, spark_format)
        parsed.append(F.when(trimmed.rlike(pattern), value))
    return F.coalesce(*parsed)


def date_rule_for(data_type: T.DataType):
    """The conversion a column of this type takes; chosen per column, never per value."""
    if isinstance(data_type, T.DateType):
        return lambda c: c
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return lambda c: utc_date(c) if isinstance(data_type, T.TimestampType) else F.to_date(c)
    if isinstance(data_type, T.NumericType):
        return serial_to_date
    if isinstance(data_type, T.StringType):
        return text_to_date
    raise TypeError(f"no date rule for a column of type {data_type.simpleString()}")


def normalize_date(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` by a calendar date using the rule for its Spark type."""
    rule = date_rule_for(df.schema[column].dataType)
    return df.withColumn(column, rule(F.col(column)))
