"""A stored table that deliveries are merged into, one partition at a time.

Every merge writes a new folder that holds the partitions it touches, merged
with what they held before. Readers take the newest complete folder of each
partition. So a merge rewrites nothing but the partitions of its delivery, a
report that is being read never changes under the reader, and a merge that
fails half way leaves no trace in the table: Spark marks a folder as complete
(``_SUCCESS``) only when all of it is written. Replaced partitions stay on disk
until the owner of the table removes them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class MergedTable:
    """Rows told apart by ``keys`` and stored by the values of ``partition``, a column that follows from the keys."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], partition: str):
        self.spark, self.path, self.schema, self.keys, self.partition = spark, path.rstrip("/"), schema, list(keys), partition

    def _folders(self, pattern: str) -> list[str]:
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        fs = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().toString() for status in fs.globStatus(found) or []]

    def _merges(self) -> list[int]:
        return [int(re.search(r"merge=(\d+)/_SUCCESS$", path)[1]) for path in self._folders("merge=*/_SUCCESS")]

    def _newest(self) -> dict[str, str]:
        """The folder to read for each partition."""
        complete, newest = set(self._merges()), {}
        for path in self._folders(f"merge=*/{self.partition}=*"):
            merge, part = re.search(r"merge=(\d+)/([^/]+)$", path).groups()
            if int(merge) in complete:
                newest[part] = max(newest.get(part, (-1, "")), (int(merge), path))
        return {part: path for part, (_, path) in newest.items()}

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        read = self.spark.read.schema(f"{self.schema}, merge LONG").option("basePath", self.path)
        return read.parquet(*folders).drop("merge")

    def read(self) -> DataFrame:
        """The table as of the last complete merge."""
        return self._read(list(self._newest().values()))

    def merge(self, rows: DataFrame) -> None:
        """Put ``rows`` in place of those with the same keys; all others stay. Merging the same rows again changes nothing.

        One merge runs at a time.
        """
        newest = self._newest()
        number = max((int(re.search(r"merge=(\d+)$", path)[1]) for path in self._folders("merge=*")), default=0) + 1
        rows = rows.persist()
        try:
            touched = {f"{self.partition}={value}" for (value,) in rows.select(self.partition).distinct().collect()}
            merged, replaced = rows, sorted(touched & newest.keys())
            if replaced:
                held = self._read([newest[part] for part in replaced])
                merged = held.join(rows.select(self.keys), self.keys, "left_anti").unionByName(rows)
            merged.write.partitionBy(self.partition).parquet(f"{self.path}/merge={number}")
        finally:
            rows.unpersist()
