"""Column header normalisation: any source header to a lower-case snake name."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of characters other than ASCII letters and digits becomes one '_'.
SEPARATOR_RUN = "[^a-zA-Z0-9]+"


class HeaderError(ValueError):
    """Raised when headers normalise to an empty or to a shared name."""


def snake_name(header: str) -> str:
    """'Unit  Price ($)' -> 'unit_price'; camelCase is not split, 'Año' -> 'a_o'."""
    return re.sub(SEPARATOR_RUN, "_", header).lower().strip("_")


def snake_name_column(header: Column) -> Column:
    """The same rule as `snake_name`, as a Spark expression over a string column."""
    joined = F.lower(F.regexp_replace(header, SEPARATOR_RUN, "_"))
    return F.regexp_replace(joined, "^_+|_+$", "")


def normalized_names(headers: Iterable[str]) -> list[str]:
    """Normalised names in the same order; raises on empty or colliding results."""
    headers = list(headers)
    names = [snake_name(h) for h in headers]
    empty = [h for h, n in zip(headers, names) if not n]
    if empty:
        raise HeaderError(f"headers normalise to an empty name: {empty!r}")
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        if name in seen:
            raise HeaderError(
                f"headers {seen[name]!r} and {header!r} both normalise to {name!r}")
        seen[name] = header
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake name; metadata only, no data is touched."""
    return df.toDF(*normalized_names(df.columns))


def header_report(spark, tables: list[tuple[str, list[str]]]):
    """One row per source column: table_name, position (from 1), header, column_name.

    Fails first, on the driver, if any table's headers normalise to an empty or
    a shared name; the names themselves are computed by the Spark expression.
    """
    rows = []
    for table, headers in tables:
        normalized_names(headers)
        rows.extend((table, position, header) for position, header in enumerate(headers, start=1))
    frame = spark.createDataFrame(rows, "table_name string, position int, header string")
    return frame.withColumn("column_name", snake_name_column(F.col("header")))
