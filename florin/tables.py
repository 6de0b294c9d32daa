"""Reading the stored tables a job works on.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy;
Catalyst pushes the filters and column selections of each job into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when ``<root>/<name>.parquet`` exists."""
    return path_exists(spark, f"{root.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system object for a path on any storage that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists."""
    return bool(file_system(spark, path).exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    found = file_system(spark, path).listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))
    return [status.getPath().getName() for status in found if status.isDirectory()]
