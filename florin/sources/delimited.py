"""Delimited text files with a header row, every column read as text.

Mapping tables land as ``;``-separated files and mail attachments as
``,``-separated ones. Nothing is inferred: types are set afterwards by the
job that knows its keys (see ``cleaning.cast_keys``), so one odd value never
changes the type of a whole column. Spark splits large files across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, paths, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Rows of the headered files at ``paths`` (a path, glob or list), all columns text."""
    return (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("inferSchema", False).option("mode", "PERMISSIVE").csv(paths))
