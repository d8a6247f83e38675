"""Order date conversions shown side by side with the raw values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import date_rule_for, serial_to_date, text_to_date
from strata.functions.headers import normalize_headers
from strata.functions.values import strip_space


def serial_dates(lines: DataFrame) -> DataFrame:
    """order_id, the raw serial (NaN and NULL kept) and its calendar date."""
    lines = normalize_headers(lines)
    return lines.select("order_id", F.col("order_date").alias("serial"),
                        serial_to_date(F.col("order_date")).alias("order_date"))


def text_dates(lines: DataFrame) -> DataFrame:
    """order_id, the raw date text and the date it parses to under the format list."""
    lines = normalize_headers(lines)
    return lines.select("order_id", F.col("order_date").alias("order_date_text"),
                        text_to_date(F.col("order_date")).alias("order_date"))


def order_date_forms(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Every line of every source with its order date, the rule chosen by column type."""
    parts = []
    for name, df in sources:
        df = normalize_headers(df)
        rule = date_rule_for(df.schema["order_date"].dataType)
        parts.append(df.select(F.lit(name).alias("source"), "order_id",
                               rule(F.col("order_date")).alias("order_date")))
    return reduce(DataFrame.unionAll, parts)


# One or two digits, a separator, one or two digits, the same separator and a year.
_AMBIGUOUS_DATE = r"\A([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})\z"
# A text's mask has the bit of each reading that gives a real date.
DAY_FIRST, MONTH_FIRST = 1, 2


def date_orders(lines: DataFrame) -> DataFrame:
    """Per separator, whether a delivery's date texts put the day or the month first.

    Only texts such as 25/12/2021, which one reading alone turns into a real
    date, decide. Texts of any other form are left out.
    """
    text = strip_space(F.col("order_date"))
    first, separator, second, year = (F.regexp_extract(text, _AMBIGUOUS_DATE, g) for g in (1, 2, 3, 4))
    date = F.concat_ws("/", first, second, year)
    mask = (F.when(F.try_to_date(date, "d/M/yyyy").isNotNull(), DAY_FIRST).otherwise(0)
            + F.when(F.try_to_date(date, "M/d/yyyy").isNotNull(), MONTH_FIRST).otherwise(0))
    counts = (normalize_headers(lines).where(text.rlike(_AMBIGUOUS_DATE))
              .select(separator.alias("separator"), mask.alias("mask"))
              .groupBy("separator").agg(
                  F.count(F.lit(1)).alias("texts"),
                  F.count_if(F.col("mask") == DAY_FIRST).alias("day_first"),
                  F.count_if(F.col("mask") == MONTH_FIRST).alias("month_first")))
    return counts.withColumn("date_order", F.expr("""
        CASE WHEN day_first > 0 AND month_first > 0 THEN 'mixed'
             WHEN day_first > 0 THEN 'day first'
             WHEN month_first > 0 THEN 'month first'
             ELSE 'undecided' END"""))
