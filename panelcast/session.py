"""Session settings and shared working folders.

The library never creates a session behind the caller's back: every job takes
the caller's ``SparkSession``.  ``build_session`` is a convenience for scripts
and tests; on a cluster the session comes from ``spark-submit`` and its
configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, UTC keeps dates independent of the
# machine, ANSI mode turns malformed casts into errors instead of nulls.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Delete reliable checkpoint files once nothing references them, so
    # long-running streams and repeated upserts do not accumulate them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "panelcast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir``.  Only a local session
    without it gets a fresh temporary folder; a cluster session without a
    shared folder is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="panelcast-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    return checkpoint_root(spark)


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run."""
    root = ensure_checkpoint_dir(spark)
    return _join(root, "panelcast-work", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def join_path(*parts: str) -> str:
    return _join(*parts)


def _resolved(spark: SparkSession, path: str):
    """A path and its file system, as Spark finds them: without a scheme, on the default file system."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """The full URI of a path."""
    hadoop, fs = _resolved(spark, path)
    return fs.makeQualified(hadoop).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop, fs = _resolved(spark, path)
    return fs.exists(hadoop)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    hadoop, fs = _resolved(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hadoop)] if fs.exists(hadoop) else []


def read_small_file(spark: SparkSession, path: str) -> str:
    hadoop, fs = _resolved(spark, path)
    stream = fs.open(hadoop)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears as a whole or not at all; an existing one is an error."""
    hadoop, fs = _resolved(spark, path)
    unfinished, _ = _resolved(spark, join_path(path.rsplit("/", 1)[0], f"_{uuid.uuid4().hex}"))
    out = fs.create(unfinished)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hadoop) or not fs.rename(unfinished, hadoop):
        raise FileExistsError(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    hadoop, fs = _resolved(spark, path)
    fs.delete(hadoop, True)
