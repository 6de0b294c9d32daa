"""Cleaning operators for company, location and mutation feeds.

Row-local edits are single projections. The only whole-batch condition,
"default a column when every value of the batch is empty", aggregates one
flag row per batch (partially aggregated map-side) and joins it back, so no batch is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.functions.text import file_name, has_text, is_empty, null_as_empty, strip_ws


def feed_files(df: DataFrame, feed: str, path_col: str = "source_file") -> DataFrame:
    """Rows of files whose name (after the last '/') contains ``<feed>_``, case ignored."""
    return df.filter(F.lower(file_name(path_col)).contains(f"{feed.lower()}_"))


def dedupe_rows(df: DataFrame, keys) -> DataFrame:
    """Identical repeated rows once; rows equal in ``keys`` are copies of each other."""
    return df.dropDuplicates(list(keys))


def default_if_all_empty(df: DataFrame, columns, by, default: str = "0") -> DataFrame:
    """Set each column to ``default`` on every row of a batch where all its values are empty."""
    by = [by] if isinstance(by, str) else list(by)
    flags = df.groupBy(*by).agg(*[
        F.bool_and(is_empty(c)).alias(f"_all_empty_{i}") for i, c in enumerate(columns)])
    joined = df.join(flags, by, "left")
    edits = {c: F.when(F.col(f"_all_empty_{i}"), F.lit(default)).otherwise(F.col(c))
             for i, c in enumerate(columns)}
    return joined.withColumns(edits).drop(*[f"_all_empty_{i}" for i in range(len(columns))])


def clear_on_expiry(df: DataFrame) -> DataFrame:
    """Where expiry_date is not null, null both it and FH_registration_nr (both see the original date)."""
    ended = F.col("expiry_date").isNotNull()
    return df.withColumns({
        "FH_registration_nr": F.when(ended, F.lit(None).cast("string"))
        .otherwise(F.col("FH_registration_nr")),
        "expiry_date": F.when(ended, F.lit(None).cast("string")).otherwise(F.col("expiry_date")),
    })


def status_by_expiry(df: DataFrame) -> DataFrame:
    """``in`` where expiry_date is null, else ``uit`` (a blank date counts as ended)."""
    return df.withColumn("status", F.when(F.col("expiry_date").isNull(), F.lit("in"))
                         .otherwise(F.lit("uit")))


def expired(c) -> Column:
    """Carries an expiry date: non-empty once white space is stripped."""
    return F.coalesce(F.length(strip_ws(c)) > 0, F.lit(False))


def pad_kvk(c) -> Column:
    """Null becomes ''; values of 2 to 7 characters gain exactly one leading zero."""
    v = null_as_empty(c)
    return F.when(F.length(v).between(2, 7), F.concat(F.lit("0"), v)).otherwise(v)


def level_and_role(name_col) -> tuple[Column, Column]:
    """Location level '2' and role 'O' for rows with a non-blank company name, else ''."""
    named = has_text(name_col)
    return (F.when(named, F.lit("2")).otherwise(F.lit("")),
            F.when(named, F.lit("O")).otherwise(F.lit("")))


_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def cast_keys(df: DataFrame, columns, strict: bool = False, fill_text: bool = False) -> DataFrame:
    """Integer key columns, whatever type they were landed as.

    Text keys may carry spreadsheet decimals (``10600000.0``), so they are read
    as ``decimal(38,10)`` and truncated to ``bigint``; blank text is null. A
    strict cast fails the job on any other value (for keys that must be
    sound, such as product keys); a lenient one turns it into null (for
    mapping tables). Columns that are already integral are only widened to
    ``bigint``. With ``fill_text`` null text in the other columns becomes ''.
    """
    types = dict(df.dtypes)
    keys = set(columns)

    def key(name: str) -> Column:
        c = F.col(f"`{name}`")
        if types[name] in _INTEGRAL:
            return c.cast("bigint").alias(name)
        text = F.nullif(strip_ws(c.cast("string")), F.lit(""))
        value = text.try_cast("decimal(38,10)").try_cast("bigint")
        if strict:
            value = F.when(text.isNotNull() & value.isNull(), F.raise_error(
                F.concat(F.lit(f"not an integer key in {name}: "), text))).otherwise(value)
        return value.cast("bigint").alias(name)

    def other(name: str) -> Column:
        c = F.col(f"`{name}`")
        if fill_text and types[name] == "string":
            return F.coalesce(c, F.lit("")).alias(name)
        return c

    return df.select(*[key(c) if c in keys else other(c) for c in df.columns])
