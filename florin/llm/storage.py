"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from florin.session import new_work_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str, rows_per_file: int = 0, partition_by: tuple[str, ...] = (),
            compression: str | None = None) -> DataFrame:
    """The same rows read back from Parquet, so that later steps never repeat the work.

    A lost executor costs nothing: the files lie in ``spark.checkpoint.dir``. What was shuffled
    to make the rows is not needed any more, so Spark is told to drop it at once.
    """
    path = new_work_dir(df.sparkSession, purpose)
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, "false")
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(*partition_by).parquet(path, compression=compression)
    finally:
        conf.set(_DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
