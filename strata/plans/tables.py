"""Table operations of the layers: reset, append, replace, publish, read."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.conform import conform
from strata.plans.layers import Layers

RESET_PROPERTY = "strata.reset"


def _exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def reset_table(spark: SparkSession, layers: Layers, relation: str, schema: T.StructType) -> None:
    """Leave `relation` empty with the declared schema, whatever was there.

    The table also reads the sub-folders of its location, where streams put
    their micro-batches.
    """
    name = layers.table(relation)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (spark.createDataFrame([], schema).write.mode("overwrite").format("parquet")
     .option("path", layers.location(relation)).option("recursiveFileLookup", True)
     .saveAsTable(name))
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{RESET_PROPERTY}' = '{uuid.uuid4().hex[:12]}')")


def last_reset(spark: SparkSession, layers: Layers, relation: str) -> str:
    """Names the reset that `relation` was last emptied by; a stream that fills it starts anew after each."""
    found = spark.sql(f"SHOW TBLPROPERTIES {layers.table(relation)}").where(F.col("key") == RESET_PROPERTY)
    row = found.first()
    return row["value"] if row else "none"


def append_rows(spark: SparkSession, layers: Layers, df: DataFrame, relation: str,
                drop_extra: bool = False) -> int:
    """Append `df` to an existing table by column name; returns the rows written.

    Missing columns are filled with NULL and values are cast strictly to the
    table's types; extra columns fail the call unless `drop_extra` is set, in
    which case nothing is written for them. No deduplication. The row count is
    observed during the write, so the data is read once.
    """
    name = layers.table(relation)
    target = spark.table(name).schema
    rows = conform(df, target, drop_extra=drop_extra)
    observed = Observation(f"append_{relation}".replace(".", "_"))
    rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append") \
        .format("parquet").saveAsTable(name)
    return int(observed.get["rows"])


@dataclass(frozen=True)
class TableVersion:
    """Rows written for a table but not yet shown under its name."""

    relation: str
    location: str
    schema: T.StructType
    rows: int


def write_version(df: DataFrame, layers: Layers, relation: str) -> TableVersion:
    """Write `df` as the next version of `relation`, in a folder no reader uses."""
    location = f"{layers.location(relation)}/v-{uuid.uuid4().hex[:16]}"
    observed = Observation(f"replace_{relation}".replace(".", "_"))
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .parquet(location)
    return TableVersion(relation, location, df.schema, int(observed.get["rows"]))


def _column_types(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _show(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Point the catalog entry `name` at `location`.

    With the same columns this is one change of the entry. With other columns
    the entry is made anew, and readers find no table for that moment.
    """
    if _exists(spark, name) and _column_types(spark.table(name).schema) == _column_types(schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
        return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def _detail(spark: SparkSession, name: str, key: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == key)
    return details.first()["data_type"]


@contextmanager
def all_or_none(spark: SparkSession, layers: Layers, tables: Iterable[str], views: Iterable[str] = ()):
    """Undo every change of the named catalog entries if the block fails.

    Tables are pointed back at the versions they showed and views get their
    old text; what did not exist before is taken out of the catalog again.
    """
    tables = [layers.table(t) for t in tables]
    views = [layers.table(v) for v in views]
    old_tables = {n: (_detail(spark, n, "Location"), spark.table(n).schema)
                  for n in tables if _exists(spark, n)}
    old_views = {n: _detail(spark, n, "View Text") for n in views if _exists(spark, n)}
    try:
        yield
    except BaseException:
        for name in tables:
            if name in old_tables:
                _show(spark, name, *old_tables[name])
            else:
                spark.sql(f"DROP TABLE IF EXISTS {name}")
        for name in views:
            if name in old_views:
                spark.sql(f"CREATE OR REPLACE VIEW {name} AS {old_views[name]}")
            else:
                spark.sql(f"DROP VIEW IF EXISTS {name}")
        raise


def show_version(spark: SparkSession, layers: Layers, version: TableVersion) -> None:
    """Show a written version under its table's name, with the version's columns."""
    _show(spark, layers.table(version.relation), version.location, version.schema)


def replace_table(spark: SparkSession, layers: Layers, df: DataFrame, relation: str) -> int:
    """Replace `relation` by the rows and columns of `df`; returns the rows written.

    The previous version stays in place while the new one is written, so `df`
    may read the table it replaces, and readers never see a part of the rows.
    """
    version = write_version(df, layers, relation)
    show_version(spark, layers, version)
    return version.rows


def append_batch(spark: SparkSession, layers: Layers, df: DataFrame, relation: str,
                 batch: str) -> None:
    """Append `df` as the batch named `batch`; appending that batch again replaces it."""
    name = layers.table(relation)
    conform(df, spark.table(name).schema).write.mode("overwrite") \
        .parquet(f"{layers.location(relation)}/{batch}")
    spark.sql(f"REFRESH TABLE {name}")


def publish_view(spark: SparkSession, layers: Layers, relation: str, select_sql: str) -> None:
    """CREATE OR REPLACE VIEW: the view shows the current rows of its sources."""
    spark.sql(f"CREATE OR REPLACE VIEW {layers.table(relation)} AS {select_sql}")


def row_count(spark: SparkSession, layers: Layers, relation: str) -> int:
    return spark.table(layers.table(relation)).count()


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A small (relation, rows) report frame."""
    return spark.createDataFrame(counts, "relation string, rows bigint")
