"""JSON arrays of records of any size, read by many tasks at once.

A document is cut at every closing brace, which any number of tasks can do in their
own block of it. A brace may stand in a text, though, and whether it does depends on all
quotes before it. So each block first tells whether its quotes are even or
odd in number; these summaries, one for each block, add up to the state in which every
block begins. Then each task puts its own records together, and the few that lie
across blocks are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import ship_package

#: Where a record lies: whole in a block, or one piece of it at the block's start or end.
WHOLE, GOES_ON, BEGINS = "whole", "goes on", "begins"
RECORDS = "file string, block long, place string, first boolean, text string"
SPACE = r"[ \t\r\n]*"


def only_files(rows: DataFrame, files: DataFrame | None) -> DataFrame:
    """The rows of those files that are in `files`, or all without it."""
    return rows if files is None else rows.join(F.broadcast(files.select("file")), "file", "left_semi")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The texts between closing braces in file order, each with whether its quotes are odd."""
    quotes = F.length(F.regexp_replace("value", r'(?s)\\.|[^"\\]+', ""))
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "}").text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), "value",
                    F.col("_metadata.file_size").alias("file_size"), (quotes % 2 == 1).alias("odd")))


def _block_states(pieces: DataFrame) -> DataFrame:
    """Whether each block begins within a text; a document that doesn't end as an array fails."""
    blocks = pieces.withColumn("at", F.monotonically_increasing_id()).groupBy("file", "block").agg(
        (F.count_if("odd") % 2).alias("odd"), F.max_by("value", "at").alias("last"),
        # Less the brace after each piece but the last; one more at the end leaves no piece.
        (F.sum(F.octet_length("value") + 1)).alias("size"), F.max("file_size").alias("file_size"))
    whole = Window.partitionBy("file").orderBy("block")
    every = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("odd").over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = F.last("last").over(every).rlike(rf"\A{SPACE}(\[{SPACE})?\]{SPACE}\z") & (
        F.sum("odd").over(every) % 2 == 0) & (F.sum("size").over(every) == F.col("file_size") + 1)
    return blocks.select("file", "block", F.when(ends, before % 2 == 1).otherwise(
        F.raise_error(F.concat(F.lit("not a whole JSON array: "), "file")).cast("boolean")).alias("inside"))


def _in_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block, whose pieces come in order."""
    block, held, inside, place, first = None, [], False, WHOLE, False
    for batch in rows:
        found = []
        for file, start, value, odd, begins_inside in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) != block:
                if held:
                    found.append((*block, BEGINS if place == WHOLE else GOES_ON, first, "}".join(held)))
                block, held, inside, first = (file, start), [], begins_inside, start == 0
                place = GOES_ON if inside else WHOLE
            held.append(value)
            inside ^= odd
            if not inside:
                found.append((*block, place, first, "}".join(held)))
                held, place, first = [], WHOLE, False
        yield _record_rows(found)
    if held:
        yield _record_rows([(*block, BEGINS if place == WHOLE else GOES_ON, first, "}".join(held))])


def _record_rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * 5, kinds)],
        names=[field.split()[0] for field in RECORDS.split(", ")])


def _object_text(text: Column, first: Column) -> Column:
    """The record's own text: an array's first record follows its bracket, others a comma."""
    lead = F.when(first, rf"\A{SPACE}\[{SPACE}\{{").otherwise(rf"\A{SPACE},{SPACE}\{{")
    return F.when(F.regexp_like(text, lead), F.concat(
        F.regexp_replace(text, rf"\A{SPACE}[\[,]{SPACE}", ""), F.lit("}"))).otherwise(
        F.raise_error(F.concat(F.lit("not an array of JSON objects, near: "), F.left(text, F.lit(80)))))


def read_record_texts(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """file and value, the JSON text of a record, of all files at ``path``.

    Each file is one array of objects without objects inside. Records come in no order.
    Given ``files``, only those in its column `file` are read.
    """
    ship_package(spark)
    pieces = only_files(_pieces(spark, path), files)
    # One row for each block of the files, some hundred bytes for as many megabytes.
    placed = pieces.join(F.broadcast(_block_states(pieces)), ["file", "block"]).select(
        "file", "block", "value", "odd", "inside")
    records = placed.mapInArrow(_in_blocks, RECORDS)
    order = Window.partitionBy("file").orderBy("block", F.col("place") == BEGINS)
    across = (records.filter(F.col("place") != WHOLE)
              .withColumn("number", F.count_if(F.col("place") == BEGINS).over(order))
              .groupBy("file", "number").agg(
                  F.max("first").alias("first"), F.array_sort(F.collect_list(F.struct("block", "text")))
                  .alias("parts"))
              .select("file", "first", F.array_join("parts.text", "}").alias("text")))
    found = records.filter(F.col("place") == WHOLE).select("file", "first", "text").union(across)
    ending = F.regexp_like("text", F.lit(rf"\A{SPACE}(\[{SPACE})?\]{SPACE}\z"))
    return found.filter(~ending).select("file", _object_text(F.col("text"), F.col("first")).alias("value"))
