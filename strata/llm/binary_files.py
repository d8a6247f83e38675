"""Binary files written by Spark itself, so any storage that Spark reaches will do.

Spark has no sink for binary files. Its text sink, though, writes a column's
bytes unchanged and a separator after each row. Where a file format always
ends in the same bytes, these serve as the separator, and the files are
exactly what was asked for, committed like any other output of a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(contents: DataFrame, folder: str, ending: str, rows_per_file: int = 0,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write the binary column ``content``, whose rows lack the bytes ``ending``.

    With ``rows_per_file`` each that many rows make a file; otherwise a task's
    rows follow each other in one file (for each value of ``partition_by``).
    """
    (contents.select(*partition_by, F.col("content").cast("string"))
     .write.partitionBy(*partition_by).option("lineSep", ending)
     .option("maxRecordsPerFile", rows_per_file).text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: path, content."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "part-*").load(folder).select("path", "content"))
