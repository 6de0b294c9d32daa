"""Suggested bricks: a hand-worked table (made up), no examples at all, and held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from florin.jobs.classification import suggest_missing_bricks
from florin.operators.suggestions import suggest_bricks

KEYS = "product_id bigint, keys array<struct<kind: int, value: bigint>>"


@pytest.fixture
def keys(spark):
    """Kind 0 names bricks rightly, kind 1 doesn't; product 20 knows both, 21 only the latter, 22 none, 23 has no keys."""
    rows = [(n, [(0, n % 2), (1, 7)]) for n in range(8)]
    return spark.createDataFrame([*rows, (20, [(0, 1), (1, 7)]), (21, [(1, 7)]), (22, [(0, 99)]), (23, [])], KEYS)


def test_the_most_reliable_key_decides(spark, keys):
    examples = spark.createDataFrame([(n, 500 - n % 2) for n in range(8)], "product_id bigint, brick_code bigint")
    got = {r.product_id: (r.suggested_brick, r.confidence) for r in suggest_bricks(keys, examples).collect()}
    assert len(got) == 12
    assert got[20][0] == 499 and got[20][1] == 4 / 5    # four examples agree
    assert got[21][0] == 499 and got[21][1] < 0.5    # four examples each: the smaller code
    assert got[22] == got[23] == (499, 0.0)


def test_nothing_to_learn_from(spark, keys):
    got = suggest_bricks(keys, spark.createDataFrame([], "product_id bigint, brick_code bigint")).collect()
    assert len(got) == 12 and {(r.suggested_brick, r.confidence) for r in got} == {(None, 0.0)}


def test_held_out_products_get_their_own_brick(spark, sf001):
    from florin.jobs.classification import classified_products
    got = suggest_missing_bricks(spark, sf001)
    classified = classified_products(spark, sf001)
    assert got.count() == classified.where("matched_rule = 8 OR product_id % 10 = 0").count() == got.select("product_id").distinct().count()
    rows = got.where("held_out").join(classified, "product_id").select(
        "confidence", (F.col("suggested_brick") == F.col("brick_code")).alias("right")).toPandas()
    surer = rows.confidence > rows.confidence.median()
    assert rows.right.mean() >= 0.5 and rows.right[surer].mean() >= rows.right[~surer].mean()
    assert rows.confidence.between(0, 1).all()
