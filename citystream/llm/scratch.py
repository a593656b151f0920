"""Intermediate tables and files in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from citystream.session import run_folder

#: Has Spark remove the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before. The shuffle files behind ``df`` go at once, or those of all
    steps would fill the disks until the driver happens to collect its garbage.
    """
    path = run_folder(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
