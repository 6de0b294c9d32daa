"""Data-quality checks over feed tables.

All checks return violation rows and never drop input rows. Each row-level
check is one projection with an array of conditional structs that is
exploded, so a check is a single scan without shuffle. Only the duplicate
check aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from florin.functions.text import strip_ws

# Python-style full matches: \d is any Unicode decimal digit, A is ASCII letters only.
_TYPE_PATTERNS = {"N": r"(?U)\A\d*\z", "A": r"\A[A-Za-z]*\z"}
# One final ".0", also right before a final line feed.
_FINAL_DOT_ZERO = r"\.0(?=\n?\z)"


def _sql_text(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _rule_structs(column: str, v: str, ftype: str, max_len: int, row_label: str) -> list[str]:
    """SQL for the conditional violation structs of one rule (null where it holds)."""
    prefix = f"{_sql_text(column + '[row ')}, CAST({row_label} AS STRING), ']: '"
    name = _sql_text(column)
    out = [f"CASE WHEN length({v}) > {max_len} THEN named_struct('column', {name}, "
           f"'rule', 'length', 'value', {v}, 'message', concat({prefix}, 'length ', "
           f"CAST(length({v}) AS STRING), {_sql_text(f' > {max_len}')})) END"]
    if ftype in _TYPE_PATTERNS:
        out.append(f"CASE WHEN NOT {v} RLIKE {_sql_text(_TYPE_PATTERNS[ftype])} THEN "
                   f"named_struct('column', {name}, 'rule', 'type', 'value', {v}, 'message', "
                   f"concat({prefix}, {_sql_text(f'invalid ({ftype}): ' + chr(39))}, {v}, \"'\")) END")
    return out


def validate_fields(df: DataFrame, rules: dict, id_cols, row_label: str,
                    strip_dot_zero: bool, values: dict | None = None) -> DataFrame:
    """Violations of field rules: (id_cols..., column, rule, value, message).

    ``values`` may map a rule column to the SQL expression that yields it
    (for rows held as maps); otherwise rule columns are matched to
    ``df.columns`` exactly, case included, and absent ones are skipped.

    The whole check is one generated SQL projection: the rule values first,
    then an array of conditional structs that is filtered and exploded. It
    is a single scan without shuffle, and building it costs two calls into
    the JVM however many rules there are.
    """
    sources = []
    for column in rules:
        if values is not None:
            if column in values:
                sources.append((column, values[column]))
        elif column in df.columns:
            sources.append((column, _sql_ident(column)))
    ids = [_sql_ident(c) for c in id_cols]
    label = _sql_ident(row_label)
    if row_label not in id_cols:
        ids_and_label = ids + [label]
    else:
        ids_and_label = ids
    staged_cols = []
    for i, (column, src) in enumerate(sources):
        v = f"coalesce({src}, '')"
        if strip_dot_zero:
            v = f"regexp_replace({v}, {_sql_text(_FINAL_DOT_ZERO)}, '')"
        staged_cols.append(f"{v} AS _v{i}")
    if not sources:
        empty = "CAST(array() AS array<struct<column:string,rule:string,value:string,message:string>>)"
        return df.selectExpr(*ids, f"inline({empty})")
    staged = df.selectExpr(*ids_and_label, *staged_cols)
    structs = []
    for i, (column, _) in enumerate(sources):
        ftype, max_len = rules[column]
        structs += _rule_structs(column, f"_v{i}", ftype, max_len, label)
    return staged.selectExpr(*ids, f"inline(filter(array({', '.join(structs)}), x -> x IS NOT NULL))")


def find_delimiter_cells(df: DataFrame, columns, id_cols, char: str = ";") -> DataFrame:
    """Every non-null cell of ``columns`` whose text contains ``char``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in columns])
    return df.select(*id_cols, F.inline(F.filter(cells, lambda s: s["value"].contains(char))))


def check_required_if(df: DataFrame, trigger: str, required, id_cols) -> DataFrame:
    """Where ``trigger`` is not null, one row per ``required`` column that is null."""
    cells = F.array(*[F.when(F.col(trigger).isNotNull() & F.col(c).isNull(), F.lit(c))
                      for c in required])
    return df.select(*id_cols, F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("column"))


def check_kvk(df: DataFrame, column: str, id_cols) -> DataFrame:
    """Present Chamber of Commerce numbers that are not exactly eight digits 0-9 once stripped."""
    value = strip_ws(column)
    return (df.filter(F.col(column).isNotNull() & ~value.rlike(r"\A[0-9]{8}\z"))
            .select(*id_cols, value.alias("value")))


def find_duplicates(df: DataFrame, key: str, within: str) -> DataFrame:
    """All rows whose ``key`` (null equals null) recurs within the same ``within`` group.

    Duplicate keys are found by a partial aggregate, then matched back with a
    null-safe semi join: a hot key (many nulls in one file) never lands whole
    in one task, and the key list is broadcast only when counted small.
    """
    dup_keys = (df.groupBy(within, key).count().filter(F.col("count") > 1)
                .select(F.col(within).alias("_w"), F.col(key).alias("_k")))
    cond = (df[within] == dup_keys["_w"]) & df[key].eqNullSafe(dup_keys["_k"])
    return df.join(dup_keys, cond, "left_semi")

