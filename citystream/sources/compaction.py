"""Compaction of a partitioned directory tree of small files.

The source tree holds ``<column>=<value>`` directories with many small files;
the destination mirrors the tree with one file per directory. Records already
in a destination directory are merged with the staged ones, so a directory
may be compacted again as new data arrives.

The job writes the merged records to a staging folder inside the destination
(its name starts with ``_``, which readers skip), checks per-directory record
counts against the inputs, and only then swaps each staged directory into
place; a replaced directory is moved aside under the same staging folder, not
deleted. Source files stay, or are moved aside on request.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_DIR = "_compaction"


@dataclass
class CompactionResult:
    directories: int
    records: int
    staging: str


class CompactionCheckFailed(RuntimeError):
    """Staged record counts differ from the input counts; nothing was swapped."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _read_tree(spark: SparkSession, root: str, fmt: str, directories: Iterable[str] = ("",)) -> DataFrame:
    paths = [f"{root.rstrip('/')}/{name}" for name in directories]
    return spark.read.format(fmt).option("basePath", root).load(paths)


def _counts(df: DataFrame, column: str) -> Counter:
    return Counter({r[0]: r[1] for r in df.groupBy(column).agg(F.count(F.lit(1))).collect()})


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to a path that must not exist yet."""
    fs, new, jvm = _fs(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(jvm.org.apache.hadoop.fs.Path(source), new):
        raise RuntimeError(f"could not move {source} to {target}")


def compact_partitions(
    spark: SparkSession, src: str, dst: str, column: str, fmt: str = "parquet", retire_source: bool = False
) -> CompactionResult:
    """Merge each ``column=value`` directory of ``src`` (plus ``dst``'s records) into one file in ``dst``.

    Only directories that receive records are rewritten. Raises
    :class:`CompactionCheckFailed` without touching ``dst`` if the staged counts
    do not add up.

    With ``retire_source`` the files that were read are moved to ``_compaction``
    inside ``src`` once their records are in place, so a second run adds nothing.
    Without it, another run over the same source adds its records again.
    """
    src, dst = src.rstrip("/"), dst.rstrip("/")
    received = sorted(name for name, files in files_per_directory(spark, src, column).items() if files)
    if not received:
        return CompactionResult(0, 0, "")
    run = uuid.uuid4().hex
    staging_root = f"{dst}/{STAGING_DIR}/{run}"
    staging = f"{staging_root}/staged"
    incoming = _read_tree(spark, src, fmt, received)
    consumed = incoming.inputFiles() if retire_source else []
    present = [name for name in received if path_exists(spark, f"{dst}/{name}")]
    merged, expected = incoming, _counts(incoming, column)
    if present:
        existing = _read_tree(spark, dst, fmt, present).select(*incoming.columns)
        merged, expected = merged.unionByName(existing), expected + _counts(existing, column)

    # One task per directory value: each directory gets exactly one file.
    merged.repartition(column).write.mode("errorifexists").partitionBy(column).format(fmt).save(staging)
    staged = _counts(_read_tree(spark, staging, fmt), column)
    if staged != expected:
        raise CompactionCheckFailed(f"staged counts {staged} differ from inputs {expected}")

    for name in received:
        replaced = f"{staging_root}/replaced/{name}"
        if name in present:
            _move(spark, f"{dst}/{name}", replaced)
        try:
            _move(spark, f"{staging}/{name}", f"{dst}/{name}")
        except Exception:
            if name in present:
                _move(spark, replaced, f"{dst}/{name}")
            raise
    for path in consumed:
        directory, file = unquote(path).rsplit("/", 2)[1:]
        _move(spark, f"{src}/{directory}/{file}", f"{src}/{STAGING_DIR}/{run}/{directory}/{file}")
    return CompactionResult(len(received), sum(expected.values()), staging_root)


def read_compacted(spark: SparkSession, dst: str, fmt: str = "parquet") -> DataFrame:
    """The destination tree's records with their directory's partition value."""
    return _read_tree(spark, dst, fmt)


def files_per_directory(spark: SparkSession, root: str, column: str) -> dict[str, int]:
    """Data files in each ``column=value`` directory (for checks and monitoring)."""
    fs, p, _ = _fs(spark, root)
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            files = [s for s in fs.listStatus(status.getPath()) if not s.getPath().getName().startswith(("_", "."))]
            out[name] = len(files)
    return out
