"""Compare a Spark result with a DuckDB statement over the same tables."""

import glob
import math
import os

import duckdb


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, root: str, sql: str):
    cols, expected = duck_rows(root, sql)
    got = [tuple(r) for r in df.select(*cols).collect()]
    got_n, exp_n = normalised(got), normalised(expected)
    assert len(got_n) == len(exp_n), f"{len(got_n)} rows, expected {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert g == e, f"got {g}, expected {e}"
