"""Tables landed as delimited text classify exactly like the stored typed tables."""

import os

import pytest
from pyspark.sql import functions as F

from florin.operators import classify
from florin.sources.delimited import read_delimited
from florin.tables import read_tables

NAMES = ("products", "plants", "genera", "species", "product_groups", "bricks")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_text_landed_tables_classify_like_typed(spark, tmp_path, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    typed = read_tables(spark, root, NAMES)
    for name, df in typed.items():
        # Every column as text, the way a spreadsheet export lands it.
        text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
        (text.write.option("header", True).option("sep", ";")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(str(tmp_path / name)))
    landed = {name: read_delimited(spark, str(tmp_path / name)) for name in NAMES}
    assert all(t == "string" for _, t in landed["products"].dtypes)

    def classified(t):
        inputs = classify.typed_inputs(*[t[n] for n in NAMES])
        return sorted(tuple(r) for r in classify.classify_products(*inputs).collect())

    assert classified(landed) == classified(typed)
