import time
from pathlib import Path

from florin.llm.storage import written


def test_shuffled_rows_go_once_they_are_written(spark):
    files = lambda: {str(f) for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
                     for f in Path(d).rglob("shuffle_*.data")}
    before = files()
    stored = written(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.time() + 20
    while files() - before and time.time() < end:
        time.sleep(0.1)
    assert not files() - before
    assert stored.count() == 1000
