"""Stored tables as numbered versions.

A table is a folder of ``version=<n>`` folders. A full refresh writes the next version,
which counts once Spark has put its ``_SUCCESS`` marker there as the last step of the
job. A run that is interrupted thus leaves the version before it as the current one, and
whoever reads an older version keeps it. Versions are never removed here: the owner of
the folder decides how long to keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from florin.tables import folder_names, path_exists

_PREFIX = "version="


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions, the unfinished ones too, in ascending order."""
    return sorted(int(name[len(_PREFIX):]) for name in folder_names(spark, path)
                  if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit())


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a stored table, or None."""
    for number in reversed(_versions(spark, path)):
        folder = f"{path}/{_PREFIX}{number:06d}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def current_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a stored table, or None if it has none yet."""
    folder = current_folder(spark, path)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by=()) -> str:
    """Full refresh of a stored table: write ``df`` as its next version; returns that folder."""
    spark = df.sparkSession
    known = _versions(spark, path)
    folder = f"{path}/{_PREFIX}{known[-1] + 1 if known else 1:06d}"
    df.write.partitionBy(*partition_by).parquet(folder)
    return folder


def store_and_reload(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Refresh a stored table with ``df`` and read the new version back.

    Reading the stored copy cuts the lineage; the written schema is given to
    the reader, so an empty result reads back as an empty table.
    """
    folder = replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
