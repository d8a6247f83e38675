"""Raw (bronze) rows: source rows cleaned just enough to fit the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import normalize_date
from strata.functions.headers import normalize_headers
from strata.functions.values import utc_date
from strata.operators.conform import conform
from strata.schemas import IRRELEVANT_BANK_COLUMNS, RAW_BANK_SCHEMA, RAW_COFFEE_SCHEMA


def bank_raw_rows(source: DataFrame) -> DataFrame:
    """Bank records as raw rows: snake headers, the 21 declared columns.

    Repeated rows and clients stay; values are unchanged except NaN -> NULL.
    The legacy score columns are dropped; any other unknown column fails.
    """
    return conform(normalize_headers(source), RAW_BANK_SCHEMA, drop=IRRELEVANT_BANK_COLUMNS)


def coffee_raw_rows(source: DataFrame, date_column: str = "order_date") -> DataFrame:
    """Coffee order lines as raw rows.

    Headers are normalised, the order date is converted by the rule for its
    column type (serial number, text or timestamp), rows without a valid date
    are dropped, and the 13 declared columns are kept. No deduplication.
    """
    dated = normalize_date(normalize_headers(source), date_column)
    return conform(dated.where(F.col(date_column).isNotNull()), RAW_COFFEE_SCHEMA)


def feed_raw_rows(feed: DataFrame, drop_extra: bool = False) -> DataFrame:
    """Point-of-sale events in the raw coffee columns, matched by name.

    The order date becomes its UTC calendar date; columns the feed lacks are
    NULL. The feed's own event_id and received_at are extra columns: they are
    dropped only when `drop_extra` is set, otherwise the call fails.
    """
    dated = normalize_headers(feed).withColumn("order_date", utc_date(F.col("order_date")))
    return conform(dated, RAW_COFFEE_SCHEMA, drop_extra=drop_extra)
