"""Parsing mailed feed files held as binary content in a table.

Two-header veiling files are parsed with array expressions on the file row:
decode (invalid bytes become U+FFFD), split lines, drop empty ones, join the
two header lines into column names, then cut or pad every data line to the
header width. Quotes are ordinary characters. A file is one row, so a file's
lines are handled by one task; the work scales with the number of files.

Bulb CSV files use standard CSV quoting (fields may span lines), which Spark's
line-based ``from_csv`` cannot split, so each file is parsed by Python's csv
module inside an Arrow-batched ``mapInArrow`` task.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.operators.sizing import spread

_TRAILING_SEMICOLONS = r";+\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def _lines(content: Column) -> Column:
    text = F.make_valid_utf8(content.cast("string"))
    return F.filter(F.split(F.regexp_replace(text, "\r\n", "\n"), "\n"), lambda l: l != F.lit(""))


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, _TRAILING_SEMICOLONS, ""), ";", -1)


def parse_two_header_files(files: DataFrame, id_cols=("message_id",)) -> DataFrame:
    """Per file: ``names`` (array), ``rows`` (array of padded field arrays) and
    ``reject_reason`` (null for accepted files)."""
    lines = F.col("_lines")
    names = F.concat(F.transform(_fields(F.get(lines, 0)), _strip),
                     F.transform(_fields(F.get(lines, 1)), _strip))
    staged = files.select(*id_cols, _lines(F.col("content")).alias("_lines")).withColumn(
        "names", F.when(F.size("_lines") >= 3, names))
    width = F.size("names")
    data = F.slice("_lines", 3, F.greatest(F.size("_lines") - 2, F.lit(0)))
    room = F.greatest(width, F.lit(0))
    rows = F.transform(data, lambda l: F.slice(F.concat(_fields(l), F.array_repeat(F.lit(""), room)), 1, room))
    reason = (F.when(F.size("_lines") < 3, F.lit("fewer than 3 lines"))
              .when(F.size(F.array_distinct("names")) < width, F.lit("repeated column name")))
    return staged.select(*id_cols, "names",
                         F.when(reason.isNull(), rows).alias("rows"),
                         reason.alias("reject_reason"))


def two_header_cells(parsed: DataFrame, id_cols=("message_id",)) -> DataFrame:
    """Long form of accepted files: one row per data cell."""
    ok = parsed.filter(F.col("reject_reason").isNull())
    per_row = ok.select(*id_cols, "names", F.posexplode("rows").alias("row_no", "fields"))
    return per_row.select(
        *id_cols, F.col("row_no").cast("int").alias("row_no"),
        F.posexplode(F.arrays_zip(F.col("names").alias("column"), F.col("fields").alias("value")))
        .alias("column_pos", "cell"),
    ).select(*id_cols, "row_no", F.col("column_pos").cast("int").alias("column_pos"),
             F.col("cell.column").alias("column"), F.col("cell.value").alias("value"))


CSV_CELL_SCHEMA = ("message_id string, pos int, row_no int, column string, value string, "
                   "reject_reason string")


def _csv_cells(batches):
    """Per CSV file: the non-null cells of its data rows, and a reject row if it or some cells can't be used."""
    for batch in batches:
        out = {k: [] for k in ("message_id", "pos", "row_no", "column", "value", "reject_reason")}

        def emit(mid, pos, row_no, column, value, reason):
            out["message_id"].append(mid)
            out["pos"].append(pos)
            out["row_no"].append(row_no)
            out["column"].append(column)
            out["value"].append(value)
            out["reject_reason"].append(reason)

        cols = batch.to_pydict()
        for mid, pos, content in zip(cols["message_id"], cols["pos"], cols["content"]):
            try:
                text = bytes(content).decode("utf-8")
            except UnicodeDecodeError:
                emit(mid, pos, None, None, None, "not valid UTF-8")
                continue
            if text.startswith("\ufeff"):
                text = text[1:]
            try:
                records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            except csv.Error as exc:
                emit(mid, pos, None, None, None, f"unreadable CSV: {exc}")
                continue
            if not records:
                emit(mid, pos, None, None, None, "no header line")
                continue
            header, seen = [], {}
            for name in records[0]:
                k = seen.get(name, 0)
                seen[name] = k + 1
                header.append(name if k == 0 else f"{name}.{k}")
            wider = sum(any(record[len(header):]) for record in records[1:])
            if wider:
                emit(mid, pos, None, None, None, f"cells without a heading in {wider} rows")
            for row_no, record in enumerate(records[1:]):
                for column, value in zip(header, record):
                    if value != "":
                        emit(mid, pos, row_no, column, value, None)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("message_id", pa.string()), ("pos", pa.int32()), ("row_no", pa.int32()),
            ("column", pa.string()), ("value", pa.string()), ("reject_reason", pa.string())]))


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Non-null cells of every CSV file plus reject rows (``reject_reason`` set)."""
    return spread(files.select("message_id", "pos", "content")).mapInArrow(_csv_cells, CSV_CELL_SCHEMA)
