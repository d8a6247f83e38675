"""JSON deliveries of bank customer records, in three layouts.

- records: each file is one array of objects keyed by header (split inside a file, too);
- columns: each file is one object mapping header -> {row key -> value} (split inside a file, too);
- lines: JSON Lines, one object per line (split inside a file by Spark itself).

Every layout is parsed by Spark's JSON reader into rows of
`map<string, string>` (values keep their JSON text), so one conversion turns
them into typed raw rows: headers are normalised on the map keys, unknown
headers fail the job, and values are cast strictly to the declared types.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.headers import snake_name_column
from strata.functions.values import nan_to_null
from strata.schemas import IRRELEVANT_BANK_COLUMNS, RAW_BANK_SCHEMA
from strata.session import ship_package
from strata.sources.column_json import read_column_cells
from strata.sources.large_json import only_files, read_record_texts

RECORDS, COLUMNS, LINES, UNKNOWN = "records", "columns", "lines", "unknown"
#: An array, or an object up to its first value or, without any, up to what follows it.
_START = re.compile(r'\s*(?:(?P<array>\[)|\{\s*(?:\}\s*\S|"(?:[^"\\]|\\.)*"\s*:\s*(?P<value>\S)))', re.DOTALL)
_FAILFAST = {"mode": "FAILFAST"}
_NAN_TEXT = ("NaN", '"NaN"')


def _only_document(text: Column, schema: str) -> Column:
    """The one JSON document in a text; anything before or after it fails the job.

    The parser stops after the first document. In brackets, all of the text has
    to be an array, and a second document shows as a second element.
    """
    documents = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", _FAILFAST)
    return F.when(F.size(documents) == 1, documents[0]).otherwise(
        F.raise_error(F.lit("a text does not hold exactly one JSON document")))


def _record_maps_from_columns(columns: DataFrame) -> DataFrame:
    """Column layout to one map per (file, row key); one shuffle regroups the cells."""
    cells = columns.select("file", "header", F.explode(
        _only_document(F.col("cells"), "map<string,string>")).alias("row_key", "value"))
    return (cells.groupBy("file", "row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("header", "value"))).alias("record"))
            .select("file", "record"))


def _record_maps_from_lines(lines: DataFrame) -> DataFrame:
    """Lines of white space are skipped; any other line holds one record or fails the job."""
    return (lines.where(F.col("value").rlike(r"\S"))
            .select("file", _only_document(F.col("value"), "map<string,string>").alias("record")))


def _integral(text: Column) -> Column:
    """JSON has one number type: 56 and 56.0 are the same integer; 56.5 fails."""
    exact = text.try_cast("bigint")
    decimal = text.try_cast("decimal(38,9)")
    bad = F.raise_error(F.concat(F.lit("not an integer in a JSON integer column: "), text))
    return (F.when(text.isNull(), F.lit(None).cast("bigint"))
            .when(exact.isNotNull(), exact)
            .when(decimal.isNotNull() & (decimal == F.floor(decimal)), decimal.cast("bigint"))
            .otherwise(bad.cast("bigint")))


def _cast(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.LongType):
        return _integral(text)
    if isinstance(data_type, T.DoubleType):
        return nan_to_null(F.when(text.isin(*_NAN_TEXT), F.lit(float("nan"))).otherwise(text.cast("double")))
    return text.cast(data_type)


def rows_from_records(records: DataFrame, schema: T.StructType = RAW_BANK_SCHEMA,
                      drop=IRRELEVANT_BANK_COLUMNS) -> DataFrame:
    """Typed rows from `record` maps keyed by raw headers.

    Keys are normalised (two headers with one snake name fail on the
    duplicate map key, an empty name fails explicitly), keys outside the
    schema and `drop` fail, a missing key gives NULL, NaN becomes NULL.
    """
    known = [f.name for f in schema.fields] + list(drop)
    record = F.transform_keys("record", lambda k, v: snake_name_column(k))
    unknown = F.array_except(F.map_keys("record"), F.array(*[F.lit(k) for k in known]))
    checked = F.when(F.array_contains(F.map_keys("record"), F.lit("")),
                     F.raise_error(F.lit("a JSON header normalises to an empty name"))) \
        .when(F.size(unknown) > 0,
              F.raise_error(F.concat(F.lit("JSON headers outside the schema: "),
                                     F.array_join(unknown, ", ")))) \
        .otherwise(F.col("record"))
    keyed = records.select(record.alias("record")).select(checked.alias("record"))
    return keyed.select(*[_cast(F.col("record")[f.name], f.dataType).alias(f.name)
                          for f in schema.fields])


def read_json_records(spark: SparkSession, path: str, **options) -> DataFrame:
    """Files holding one JSON array of records each; a file may be larger than any process."""
    return rows_from_records(_record_maps_from_lines(read_record_texts(spark, path)), **options)


def read_json_columns(spark: SparkSession, path: str, **options) -> DataFrame:
    """Files holding one column-layout object each; a file may be larger than any process."""
    return rows_from_records(_record_maps_from_columns(read_column_cells(spark, path)), **options)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file"), "value"))


def read_json_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """JSON Lines files; large files are split across tasks."""
    return rows_from_records(_record_maps_from_lines(_lines(spark, path)), **options)


def _layout(start: str) -> str | None:
    """The layout of a file that starts like this, if that is enough to tell."""
    found = _START.match(start)
    if found is None:
        return None
    if found["array"]:
        return RECORDS
    # A line without any cell is a record if others follow.
    return COLUMNS if found["value"] == "{" else LINES


def _start_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """file and layout; the texts of a file come in order, each up to a closing brace."""
    file, start, layout = None, "", None

    def known():
        empty = re.fullmatch(r"\s*\{\s*\}\s*", start)
        return pa.RecordBatch.from_pydict({"file": [file], "layout": [layout or (COLUMNS if empty else UNKNOWN)]})

    for batch in batches:
        for name, value in zip(batch["file"].to_pylist(), batch["value"]):
            if name != file:
                if file is not None:
                    yield known()
                file, start, layout = name, value.as_py(), None
            elif layout is None:
                start += "}" + value.as_py()
            else:
                continue
            layout = _layout(start) if start.lstrip()[:1] in ("[", "{", "") else UNKNOWN
    if file is not None:
        yield known()


def file_layouts(spark: SparkSession, path: str) -> DataFrame:
    """file and layout of every file at ``path``, found from how it starts; an unknown one fails the job."""
    ship_package(spark)
    starts = (spark.read.option("recursiveFileLookup", True).option("lineSep", "}").text(path)
              .where(F.col("_metadata.file_block_start") == 0)
              .select(F.col("_metadata.file_path").alias("file"), "value"))
    return starts.mapInArrow(_start_layouts, "file string, layout string").select("file", F.when(
        F.col("layout") != UNKNOWN, F.col("layout")).otherwise(
        F.raise_error(F.concat(F.lit("a JSON file is in no known layout: "), "file"))).alias("layout"))


def read_json_any_layout(spark: SparkSession, path: str, **options) -> DataFrame:
    """A folder mixing the three layouts, each file read like others of its layout."""
    layouts = file_layouts(spark, path)
    records, columns, lines = (layouts.where(F.col("layout") == name) for name in (RECORDS, COLUMNS, LINES))
    return rows_from_records(
        _record_maps_from_lines(read_record_texts(spark, path, records))
        .unionByName(_record_maps_from_columns(read_column_cells(spark, path, columns)))
        .unionByName(_record_maps_from_lines(only_files(_lines(spark, path), lines))), **options)
