"""Repairing identifiers that a spreadsheet turned into numbers.

``8,71378E+12`` is how a spreadsheet shows the GLN 8713780000000. The repair
reads the text as an exact decimal number and keeps its integer part,
truncated toward zero, when that fits a signed 64-bit integer; anything else
is left as it was. The decimal point is moved by string arithmetic, so no
digit is lost to floating point or to a fixed decimal scale.

The repair is a short chain of SQL steps, each naming the results of the
steps before it. ``with_repaired_ids`` runs every step as its own projection,
so each regular expression is evaluated once per cell however often later
steps use its result; ``repair_scientific_id`` inlines the steps into one
column expression for a single use. Both are generated as SQL text, so a feed
with many repaired columns costs one parse, not hundreds of calls into the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-text decimal number: sign, integer digits, fraction digits, exponent.
_NUMBER = r"'\\A([+-]?)([0-9]*)(?:\\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\\z'"
_EDGE_WS = r"'(?U)\\A\\s+|\\s+\\z'"
_MAX_INT_DIGITS = 19
# Stand-in for exponents beyond a long; any such shift is far past 19 digits.
_FAR = 10 ** 18

# Each step maps a name to SQL over ``{raw}`` and the names of earlier steps.
# The cleaned text has no commas, so the one match below yields the four
# number parts joined by commas (four elements after the split) or leaves the
# text whole (one element).
_STEPS = (
    {"t": f"replace(replace(regexp_replace({{raw}}, {_EDGE_WS}, ''), ',', '.'), ' ', '')"},
    {"parts": f"split(regexp_replace({{t}}, {_NUMBER}, '$1,$2,$3,$4'), ',')"},
    {
        "is_number": "coalesce(size({parts}) = 4 "
                     "AND length(get({parts}, 1)) + length(get({parts}, 2)) > 0, false)",
        "significant": "regexp_replace(concat(get({parts}, 1), get({parts}, 2)), '\\\\A0+', '')",
        "exponent": "CASE WHEN coalesce(get({parts}, 3), '') = '' THEN 0 "
                    "ELSE coalesce(try_cast(get({parts}, 3) AS BIGINT), "
                    f"CASE WHEN startswith(get({{parts}}, 3), '-') THEN {-_FAR} ELSE {_FAR} END) END",
    },
    {"point": "(CAST(length(get({parts}, 1)) AS BIGINT) + {exponent} "
              "- (length(get({parts}, 1)) + length(get({parts}, 2)) - length({significant})))"},
    {"value": "try_cast(concat(get({parts}, 0), "
              "CASE WHEN length({significant}) = 0 OR {point} <= 0 THEN '0' "
              f"WHEN {{point}} > {_MAX_INT_DIGITS} THEN NULL "
              "ELSE rpad({significant}, CAST({point} AS INT), '0') END) AS BIGINT)"},
    {"out": "CASE WHEN {is_number} AND {value} IS NOT NULL "
            "THEN CAST({value} AS STRING) ELSE {raw} END"},
)


def repair_scientific_id_sql(raw: str) -> str:
    """SQL for the repaired text of the SQL expression ``raw``, as one expression."""
    names = {"raw": raw}
    for step in _STEPS:
        names.update({name: f"({sql.format(**names)})" for name, sql in step.items()})
    return names["out"]


def repair_scientific_id(column: str) -> Column:
    """Integer part of a decimal number written in the cell, else the cell unchanged."""
    return F.expr(repair_scientific_id_sql(f"`{column}`"))


def with_repaired_ids(df: DataFrame, sources: dict[str, str]) -> DataFrame:
    """``df`` plus one repaired column per entry of ``sources`` (output name ->
    SQL expression of the raw text), computed in staged projections."""
    keep = [f"`{c}`" for c in df.columns]
    temps: list[str] = []
    stage_names = [{out: {"raw": f"`_{out}__raw`"} for out in sources}]
    out_df = df.selectExpr(*keep, *[f"{sql} AS `_{out}__raw`" for out, sql in sources.items()])
    temps += [f"_{out}__raw" for out in sources]
    for step in _STEPS:
        exprs = []
        for out in sources:
            names = stage_names[0][out]
            for name, sql in step.items():
                target = out if name == "out" else f"_{out}__{name}"
                exprs.append(f"{sql.format(**names)} AS `{target}`")
                names[name] = f"`{target}`"
                if name != "out":
                    temps.append(target)
        out_df = out_df.selectExpr("*", *exprs)
    return out_df.drop(*temps)
