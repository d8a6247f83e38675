"""Declared schemas of the raw tables and of the point-of-sale feed."""

from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(columns: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in columns])


# The raw bank customer table: 21 columns in this order.
RAW_BANK_SCHEMA = _schema([
    ("clientnum", LongType()),
    ("attrition_flag", StringType()),
    ("customer_age", LongType()),
    ("gender", StringType()),
    ("dependent_count", LongType()),
    ("education_level", StringType()),
    ("marital_status", StringType()),
    ("income_category", StringType()),
    ("card_category", StringType()),
    ("months_on_book", LongType()),
    ("total_relationship_count", LongType()),
    ("months_inactive_12_mon", LongType()),
    ("contacts_count_12_mon", LongType()),
    ("credit_limit", DoubleType()),
    ("total_revolving_bal", LongType()),
    ("avg_open_to_buy", DoubleType()),
    ("total_amt_chng_q4_q1", DoubleType()),
    ("total_trans_amt", LongType()),
    ("total_trans_ct", LongType()),
    ("total_ct_chng_q4_q1", DoubleType()),
    ("avg_utilization_ratio", DoubleType()),
])

# Columns of the bank delivery that carry nothing the job uses.
IRRELEVANT_BANK_COLUMNS = ("legacy_score_a", "legacy_score_b")

# The raw coffee order table: 13 columns in this order.
RAW_COFFEE_SCHEMA = _schema([
    ("order_id", StringType()),
    ("order_date", DateType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("quantity", LongType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("coffee_type", StringType()),
    ("roast_type", StringType()),
    ("size", StringType()),
    ("unit_price", DoubleType()),
    ("sales", DoubleType()),
])

# Point-of-sale events as they arrive.
FEED_SCHEMA = _schema([
    ("event_id", LongType()),
    ("order_id", StringType()),
    ("order_date", TimestampType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("quantity", LongType()),
    ("unit_price", DoubleType()),
    ("received_at", TimestampType()),
])
