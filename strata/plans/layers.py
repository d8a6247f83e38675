"""The three layers (raw, curated, business) as catalog schemas with locations."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from strata.session import new_work_dir

RAW, CURATED, BUSINESS = "raw", "curated", "business"
LAYER_COMMENTS = {
    RAW: "Rows as delivered, typed, with normalised headers",
    CURATED: "Cleaned and derived tables, rebuilt in full on every refresh",
    BUSINESS: "Views for reporting over the curated tables",
}

BANK_RAW = f"{RAW}.bank_churners_raw"
COFFEE_RAW = f"{RAW}.coffee_sales_raw"
BANK_CUSTOMERS = f"{CURATED}.bank_customers"
BANK_HISTORY = f"{CURATED}.bank_customer_history"
COFFEE_SALES = f"{CURATED}.coffee_sales"
COFFEE_CUSTOMERS = f"{CURATED}.coffee_customers"
DAILY_SALES_REPORT = f"{BUSINESS}.daily_sales_report"
CUSTOMER_CHURN_RISK = f"{BUSINESS}.customer_churn_risk"
DAILY_SALES_SUMS = f"{CURATED}.daily_sales_sums"
COFFEE_QUARANTINE = f"{CURATED}.coffee_quarantine"


@dataclass(frozen=True)
class Layers:
    """Where the layers live.

    A relation is named by its logical name ('raw.coffee_sales_raw'); in the
    catalog it is `<prefix>_raw.coffee_sales_raw`, stored under `<root>/raw/`.
    Nested namespaces are not available in the built-in catalog, so the
    database level of the logical name becomes the prefix.
    """

    prefix: str
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "strata") -> "Layers":
        """Layers under a new folder of the shared working area."""
        prefix = f"{label}_{uuid.uuid4().hex[:10]}"
        return cls(prefix=prefix, root=new_work_dir(spark, prefix))

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, relation: str) -> str:
        """Catalog name of a logical relation such as 'curated.coffee_sales'."""
        layer, name = relation.split(".", 1)
        return f"{self.schema(layer)}.{name}"

    def location(self, relation: str) -> str:
        layer, name = relation.split(".", 1)
        return f"{self.root}/{layer}/{name}"


def create_layers(spark: SparkSession, layers: Layers) -> None:
    """Create the raw, curated and business schemas if absent, each with a comment."""
    for layer, comment in LAYER_COMMENTS.items():
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layers.schema(layer)} "
                  f"COMMENT '{comment}' LOCATION '{layers.root}/{layer}'")
