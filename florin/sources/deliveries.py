"""Choosing delivered files: the daily drop per feed, and the first spreadsheet per folder.

Both work on a listing of files (path, modification time), whatever produced
it: a ``binaryFile`` scan of a landing folder or the file columns of a
landed table. Choices are aggregations (``max``/``min`` of a struct), so
they scale with the number of files and never sort a whole listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florin.functions.text import file_name

SPREADSHEET_EXTENSIONS = ("csv", "xlsx", "xls")


def select_daily_drop(files: DataFrame, feeds, path_col: str = "source_file",
                      time_col: str = "file_modified") -> DataFrame:
    """Per feed and day, the file whose name holds ``<feed>_<yyyyMMdd>.`` (case
    ignored) with the latest modification time; ties to the greatest path."""
    name = F.lower(file_name(path_col))
    per_feed = []
    for feed in feeds:
        days = F.regexp_extract_all(name, F.lit(f"{feed.lower()}_([0-9]{{8}})\\."), 1)
        per_feed.append(files.select(
            F.lit(feed).alias("feed"), F.explode(F.array_distinct(days)).alias("drop_day"),
            path_col, time_col))
    candidates = per_feed[0]
    for d in per_feed[1:]:
        candidates = candidates.unionByName(d)
    best = F.max(F.struct(F.col(time_col).alias("t"), F.col(path_col).alias("p")))
    return (candidates.groupBy("feed", "drop_day").agg(best.alias("_best"))
            .select("feed", "drop_day", F.col("_best.p").alias("source_file"),
                    F.col("_best.t").alias("file_modified")))


def discover_files(paths: DataFrame, path_col: str = "source_file",
                   extensions=SPREADSHEET_EXTENSIONS, folder_depth: int = 3) -> DataFrame:
    """Per folder (first ``folder_depth`` path segments), the spreadsheet-like
    file with the fewest '/' characters, then the smallest path."""
    name = file_name(path_col)
    ext = F.lower(F.regexp_extract(name, r"\.([^.]*)\z", 1))
    has_ext = name.contains(".")
    depth = (F.length(path_col) - F.length(F.regexp_replace(path_col, "/", ""))).cast("int")
    folder = F.array_join(F.slice(F.split(path_col, "/"), 1, folder_depth), "/")
    cands = (paths.select(path_col).distinct()
             .filter(has_ext & ext.isin(*extensions))
             .select(folder.alias("folder"), depth.alias("depth"), F.col(path_col).alias("path")))
    first = F.min(F.struct("depth", "path"))
    return (cands.groupBy("folder").agg(first.alias("_f"))
            .select("folder", F.col("_f.path").alias("source_file"), F.col("_f.depth").alias("depth")))
