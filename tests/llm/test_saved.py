"""What stored intermediate tables leave on disk."""

import re
import time

from shelfcast.llm.common import saved
from shelfcast.sources.store import DROP_SHUFFLES


def shuffles(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_(\d+)_", disk.getAllFiles().toString()))


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffles(spark), spark.conf.get(DROP_SHUFFLES, None)
    cached = spark.range(1000).repartition(4, "id").persist()
    cached.count()
    kept = shuffles(spark) - before
    assert kept
    stored = saved(cached.selectExpr("id % 7 AS k").groupBy("k").count(), "made-up")
    late = time.time() + 20
    while not shuffles(spark) - before <= kept and time.time() < late:  # files go in the background
        time.sleep(0.2)
    assert shuffles(spark) - before <= kept
    assert stored.count() == 7 and spark.conf.get(DROP_SHUFFLES, None) == setting
    assert cached.groupBy("id").count().count() == 1000
    cached.unpersist()
