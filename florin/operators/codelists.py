"""Derived code lists and their text export.

Hierarchy lists come from the trailing zeros of 8-digit group codes
(segment x000000, family xx0000, class xxxx00); the brick list from the
brick mapping; the colour list from attribute values whose attribute type
mentions colour. Exports are ``;``-joined lines without header or quoting,
escaping by backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin import presets as P

def _null_dates() -> list[Column]:
    return [F.lit(None).cast("date").alias(c) for c in ("entry_date", "expiry_date", "change_date")]


def hierarchy_levels(groups: DataFrame) -> DataFrame:
    pairs = groups.select(F.col("group_code").alias("code"),
                          F.col("dutch_group_description").alias("description")).distinct()
    level = (F.when(F.col("code") % 1000000 == 0, F.lit(P.SEGMENT_LIST))
             .when(F.col("code") % 10000 == 0, F.lit(P.FAMILY_LIST))
             .when(F.col("code") % 100 == 0, F.lit(P.CLASS_LIST)))
    return (pairs.select(level.cast("int").alias("code_list_id"), "code", "description", *_null_dates())
            .filter(F.col("code_list_id").isNotNull()))


def brick_code_list(bricks: DataFrame) -> DataFrame:
    return (bricks.select("brick_code", "brick_description").distinct()
            .select(F.lit(P.BRICK_LIST).cast("int").alias("code_list_id"), "brick_code",
                    "brick_description", *_null_dates()))


COLOR_COLUMNS = ["rhs_color_it", "vbn_color_name", "vbn_sub_color_name", "rgb", "red", "green",
                 "blue", "upov_color_group", "upov_color_name", "entry_date", "expiry_date",
                 "change_date_time"]


def color_code_list(snapshot_lines: DataFrame) -> DataFrame:
    """Values of attribute types described with 'kleur' (case ignored), as list 20."""
    def field(i: int) -> Column:
        return F.coalesce(F.get("fields", i), F.lit(""))

    types = (snapshot_lines.filter(F.col("code_list") == "CE")
             .select(field(0).alias("_type"), field(1).alias("_desc"))
             .filter(F.lower("_desc").contains("kleur")).select("_type").distinct())
    values = snapshot_lines.filter(F.col("code_list") == "CV").select(
        field(0).alias("_type"), field(1).alias("rhs_color_it"), field(2).alias("vbn_color_name"),
        field(3).alias("entry_date"), field(4).alias("expiry_date"),
        field(5).alias("change_date_time"))
    joined = values.join(types, "_type", "left_semi")
    blanks = {c: F.lit("") for c in COLOR_COLUMNS[2:9]}
    return (joined.withColumns(blanks)
            .select(F.lit(P.COLOR_LIST).cast("int").alias("code_list_id"), *COLOR_COLUMNS)
            .distinct())


def _escaped(c: Column) -> Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.regexp_replace(text, r"([\\;\"\r\n])", r"\\$1")


def export_lines(code_list: DataFrame, number_col: str = "code_list_id") -> DataFrame:
    """One text line per row: fields other than the list number, escaped and ';'-joined."""
    fields = [c for c in code_list.columns if c != number_col]
    return code_list.select(
        F.col(number_col).alias("code_list_id"),
        F.concat_ws(";", *[_escaped(F.col(f"`{c}`")) for c in fields]).alias("line"))


def export_file_name(number: Column, run_date: str) -> Column:
    return F.concat(F.lit("C"), number.cast("string"), F.lit(f"_{run_date}.txt"))
