"""Registry tables delivered as ``;``-separated text, the way spreadsheets export them.

A delivery is one row per file: ``(path, kind, content)``. All files of a kind
form one table whose columns are found by heading, so column order and the
spread of lines over files don't matter. Quoted cells may hold line breaks,
which Spark's line-based readers can't split, so each file is parsed by
Python's ``csv`` in the task that holds it, and leaves it in small batches.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.functions.text import strip_ws

#: Dutch headings and the library's names for them.
COLUMN_NAMES = {
    "groepscode": "group_code",
    "productid": "product_id",
    "gewas_id": "plant_registration_number",
    "geslacht_id": "genus_id",
    "soort_id": "species_id",
    "gecombineerd_product": "combined_product",
}
#: What the heading ``Naam`` stands for, by kind of file.
NAME_COLUMNS = {"Geslacht": "latin_genus_name", "Soort": "latin_species_name"}
NUMBERS = {"product_id", "group_code", "gpc_application", "brick_code", "brick_code_through_group_code"}

_LINES_AT_ONCE = 5_000
_LINE = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("cells", pa.map_(pa.string(), pa.string()))])


def column_name(heading: str, kind: str) -> str:
    plain = re.sub(r"\W", "", "_".join(heading.strip().lower().split(" ")))
    return NAME_COLUMNS.get(kind, plain) if plain == "naam" else COLUMN_NAMES.get(plain, plain)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(1 << 30)
    for batch in batches:
        for path, kind, content in zip(*(batch.column(c) for c in ("path", "kind", "content"))):
            text = io.TextIOWrapper(io.BytesIO(content.as_py() or b""), "utf-8-sig", "replace", newline="")
            records = csv.reader(text, delimiter=";")
            names = [column_name(h, kind.as_py()) for h in next(records, [])]
            rows = []
            for line_no, record in enumerate(records, 1):
                if record:
                    rows.append({"path": path.as_py(), "line_no": line_no, "cells": list(dict(zip(names, record)).items())})
                if len(rows) == _LINES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, _LINE)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _LINE)


def whole_number(text: Column) -> Column:
    """Text such as ``10600000`` or ``10600000.0`` as a number; null for anything else."""
    digits = F.regexp_extract(strip_ws(text), r"\A([+-]?[0-9]+)(\.0*)?\z", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")
