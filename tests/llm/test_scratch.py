"""Intermediate tables."""

import time

from citystream.llm.scratch import SHUFFLE_CLEANUP, settle


def shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for path in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}


def test_a_settled_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count()
    settled = settle(counts, "scratch-test")
    end = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert {tuple(r) for r in settled.collect()} == {(k, 100) for k in range(10)}
