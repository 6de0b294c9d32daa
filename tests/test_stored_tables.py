"""Stored tables keep their last complete version when a run stops half-way."""

import pytest
from pyspark.sql import functions as F

from florin.session import new_work_dir
from florin.sinks.tables import current_table, replace_table, store_and_reload


def test_an_interrupted_run_leaves_the_version_before_it(spark):
    path = new_work_dir(spark, "versions")
    assert current_table(spark, path) is None
    first = store_and_reload(spark.range(3), path)
    with pytest.raises(Exception, match="stopped half-way"):
        replace_table(spark.range(9).withColumn("x", F.raise_error(F.lit("stopped half-way")).cast("int")), path)
    assert current_table(spark, path).count() == 3
    replace_table(spark.range(5), path)
    assert current_table(spark, path).count() == 5
    assert first.count() == 3    # whoever reads an older version keeps it


def test_a_new_version_may_be_made_from_the_current_one(spark):
    path = new_work_dir(spark, "versions")
    replace_table(spark.range(2), path)
    assert store_and_reload(current_table(spark, path).union(spark.range(2)), path).count() == 4


def test_an_empty_partitioned_table_keeps_its_columns(spark):
    empty = spark.createDataFrame([], "a string, b int")
    assert store_and_reload(empty, new_work_dir(spark, "versions"), ["a"]).dtypes == empty.dtypes
