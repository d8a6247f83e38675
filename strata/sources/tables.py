"""Source tables delivered as Parquet in one folder, one file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BANK_TABLE = "bank_churners"
BANK_UPDATE_TABLE = "bank_churners_update"
COFFEE_SERIAL_TABLE = "coffee_orders"
COFFEE_TEXT_TABLE = "coffee_orders_text"
FEED_TABLE = "coffee_order_feed"


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet`, read lazily; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SourceFolder:
    """The deliveries of one load: bank records, two order workbooks, the feed."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_source_table(self.spark, self.folder, name)

    def bank(self) -> DataFrame:
        return self.table(BANK_TABLE)

    def bank_update(self) -> DataFrame:
        """A later delivery of the same kind of bank records."""
        return self.table(BANK_UPDATE_TABLE)

    def coffee_serial(self) -> DataFrame:
        """Order lines whose order date is a spreadsheet serial number."""
        return self.table(COFFEE_SERIAL_TABLE)

    def coffee_text(self) -> DataFrame:
        """Order lines whose order date is text."""
        return self.table(COFFEE_TEXT_TABLE)

    def coffee(self) -> list[tuple[str, DataFrame]]:
        """Both order line deliveries, each with the name of its table."""
        return [(COFFEE_SERIAL_TABLE, self.coffee_serial()), (COFFEE_TEXT_TABLE, self.coffee_text())]

    def feed(self) -> DataFrame:
        return self.table(FEED_TABLE)
