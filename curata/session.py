"""Where jobs put the files they make.

Jobs that write (published tables, staged intermediate tables, stream
checkpoints) place them under the shared folder the cluster names in
``spark.checkpoint.dir``.  A local session may leave that unset and then uses
the SQL warehouse folder; on a cluster it is an error, since executors wouldn't
see each other's files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_curata")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/curata/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on any storage Spark reads; errors of the
    storage itself rise."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


@contextmanager
def staging_dir(spark: SparkSession, label: str, keep_on_error: bool = False, beside: str | None = None) -> Iterator[str]:
    """A fresh folder under the work root, or next to the table ``beside``, removed when the block ends.  With
    ``keep_on_error`` it stays if the block fails, and the error names it: for rows
    that are about to replace those of a table."""
    path = f"{beside.rstrip('/')}-{label}-{uuid.uuid4().hex[:12]}" if beside else new_run_dir(spark, label)
    try:
        yield path
    except BaseException as error:
        if keep_on_error:
            error.add_note(f"The staged rows are kept in {path}")
        else:
            _remove(spark, path)
        raise
    _remove(spark, path)


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Moves the data files of one folder into another on the same storage."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    storage = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in storage.listStatus(path(source)):
        name = found.getPath().getName()
        if not name.startswith(("_", ".")) and not storage.rename(found.getPath(), path(f"{target}/{name}")):
            raise OSError(f"{name} could not be moved from {source} to {target}")


def _remove(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, reusing the session's folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
