"""Session set-up and the shared work folder.

Every job in this package works on plain DataFrames and leaves session
configuration to the caller. Three things are session-wide and are handled
here:

* Time zone. All timestamps in the data model are UTC instants. Parsing text
  into timestamps and casting wall-clock values follows the session time zone,
  so jobs that do either call :func:`pin_utc` first.
* Work folder. Streaming checkpoints, sinks of bounded replays, staging
  directories and ``DataFrame.checkpoint`` all live below the folder the
  cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
  cluster). Only when that setting is absent, as in local tests, a fresh
  local folder is created and registered.
* Arrow batches. Spark sends Python tasks 10,000 rows at a time, which are tens
  of megabytes if they hold texts. Jobs that pass texts through several Python
  tasks call :func:`limit_batches` first.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python task gets at a time (one row at least).
BATCH_BYTES = 1 << 20


def build_session(
    app_name: str = "citystream",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE stays on so that shuffle widths coalesce at run time and skewed join
    partitions are split; the UI is off because batch jobs need no server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Make the session render and parse wall-clock time as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def limit_batches(spark: SparkSession) -> None:
    """Make the session send rows to Python tasks in small batches, unless it has a limit of its own.

    A batch is held several times at once: by the executor, by the Python worker
    and in the result. Both keep that memory for later tasks.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    If neither is set and the session runs in local mode, a new local folder
    is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder on a shared file system; "
                    "executors cannot see a folder local to the driver"
                )
            root = tempfile.mkdtemp(prefix="citystream-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/citystream/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be used by plain Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
