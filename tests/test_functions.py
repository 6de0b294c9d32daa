"""Edge cases of the column functions, on small rows built here."""

import pytest
from pyspark.sql import functions as F
from florin.functions.identifiers import repair_scientific_id, with_repaired_ids
from florin.functions.names import genus_and_species
from florin.operators.cleaning import pad_kvk


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_product_names(spark):
    names = ["Rosa gallica 'Red'", "Tulipa TriumfGRP Leen", "Tulipa Triumf Grp", "   ", None,
             "Rosa canina", "Rosa\tcanina", "Rosa"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    genus, gs = genus_and_species("n")
    got = [tuple(r) for r in df.select(genus, gs).collect()]
    assert got == [("Rosa", "Rosa gallica"), ("Tulipa", "Tulipa"), ("Tulipa", "Tulipa Triumf"),
                   (None, None), (None, None), ("Rosa", "Rosa canina"), ("Rosa", "Rosa canina"),
                   ("Rosa", "Rosa")]


def test_repair_scientific_ids(spark):
    values = ["8,71378E+12", "0012", "12,7", "abc", "", None, "-0.5", "1e5",
              "9223372036854775808", " 12 "]
    want = ["8713780000000", "12", "12", "abc", "", None, "0", "100000",
            "9223372036854775808", "12"]
    assert one_column(spark, values, lambda c: repair_scientific_id("v")) == want
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    staged = with_repaired_ids(df, {"a": "v", "b": "upper(v)"}).orderBy("i").collect()
    assert [r["a"] for r in staged] == want
    assert [r["b"] for r in staged] == [w.upper() if w else w for w in want]
    assert with_repaired_ids(df, {"a": "v"}).columns == ["i", "v", "a"]


def test_repair_scientific_ids_edges(spark):
    values = ["1,5e3", "+7", "-12.9", "1e-1", "0e0", ".", "e5", "1e99999999999999999999",
              "1,2,3", "00", "12abc", "\u00a08,5E+2\u00a0", "999999999999999999e1", "-0"]
    # Exponent beyond a long, and a value one digit past a long, stay as written.
    want = ["1500", "7", "-12", "0", "0", ".", "e5", "1e99999999999999999999",
            "1,2,3", "0", "12abc", "850", "999999999999999999e1", "0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    staged = [r["a"] for r in with_repaired_ids(df, {"a": "v"}).orderBy("i").collect()]
    single = one_column(spark, values, lambda c: repair_scientific_id("v"))
    assert staged == single == want


def test_pad_kvk(spark):
    got = one_column(spark, ["1234567", "123456", "1", "12345678", None, "12"], pad_kvk)
    assert got == ["01234567", "0123456", "1", "12345678", "", "012"]
