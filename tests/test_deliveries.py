"""Delivered files: separate for each batch, dated, and no longer than allowed."""

from florin.jobs import feeds
from florin.session import stored_dir


def test_locations_are_delivered_by_feed_file_and_status(spark, sf001):
    first = feeds.clean_locations(spark, sf001, run_date="20240101")
    feeds.clean_locations(spark, sf001, run_date="20240102")
    out = stored_dir(spark, sf001, "location-delivery") + "/files"
    for day in ("20240101", "20240102"):
        stored = spark.read.option("header", True).option("sep", ";").csv(f"{out}/{day}")
        assert len(stored.columns) == 26 + 2 and stored.count() == first.count()
        assert stored.select("batch", "status").distinct().count() == first.select("source_file", "status").distinct().count()
