"""Session-level helpers: where jobs keep state, and bounded broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a parameter table may have before it is joined by
# shuffle instead of broadcast.
PARAM_BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, merged tables and quarantines live below it, so
    that every executor and a restarted driver see the same files. A local
    session without the setting gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = chosen.get() if chosen.isDefined() else None
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="trisk-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over one set of inputs.

    The folder name hashes the absolute input paths, so reruns over the same
    inputs find their earlier state and different inputs never share it.
    """
    key = "|".join(os.path.abspath(p) if "://" not in p else p for p in inputs)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/trisk/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """New, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/trisk/{job}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def move(spark: SparkSession, written: str, to: str) -> None:
    """Give a file or folder that this run wrote its final name, so that its data appears as a whole."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(to)
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"cannot rename {written} to {to}")


def date_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Date files that this run wrote one second apart, the last one now: a file stream takes the oldest first."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    now = int(time.time())
    for age, path in enumerate(reversed(paths)):
        file, date = jvm.org.apache.hadoop.fs.Path(path), (now - age) * 1000
        file.getFileSystem(conf).setTimes(file, date, -1)
        if file.getFileSystem(conf).getFileStatus(file).getModificationTime() != date:
            raise OSError(f"cannot date {path}")


FINISHED = "_FINISHED"


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Leave an empty file in ``folder`` that says that all of its data is written."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/{FINISHED}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were marked by :func:`mark_finished`, in order."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern}/{FINISHED}")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def parameter_table(df: DataFrame, max_rows: int = PARAM_BROADCAST_ROWS) -> DataFrame:
    """A parameter table (runs, hash draws) as a broadcast table of known rows, after a size check.

    Up to ``max_rows`` rows are read once and put into the plan, so
    later joins need no scan and no further size check. A larger table is
    returned unchanged, and Spark joins it by shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a step of a job to a new shared folder and read it back, so that it is computed once.

    Any executor can read the files, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Steps of one run in a new shared folder; each can be dropped once nothing reads it any more."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.steps = spark, fresh_dir(spark, job), []

    def store(self, df: DataFrame) -> DataFrame:
        """Write a step and read it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self.steps.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_last(self) -> None:
        """Remove all steps of this run but the last one."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for step in self.steps[:-1]:
            path = jvm.org.apache.hadoop.fs.Path(step)
            path.getFileSystem(conf).delete(path, True)
        self.steps = self.steps[-1:]


def _versions(spark: SparkSession, out: str) -> list[tuple[int, str]]:
    folders = finished_folders(spark, f"{out}/version=*")
    return sorted((int(f.rsplit("version=", 1)[1].split("-")[0]), f) for f in folders)


def next_version(spark: SparkSession, out: str) -> str:
    """A new folder below ``out`` for one run's output.

    :func:`mark_finished` makes it the current one in one step, so readers see
    either the old output or the new one as a whole. Older versions stay
    for readers that are still busy with them.
    """
    last = max((number for number, _ in _versions(spark, out)), default=0)
    return f"{out}/version={last + 1}-{uuid.uuid4().hex}"


def current_version(spark: SparkSession, out: str) -> str | None:
    """The folder that the last finished run wrote below ``out``; None before the first."""
    return max(_versions(spark, out), default=(0, None))[1]
