"""What a streaming job keeps between micro-batches, as small tables in shared storage.

A job that handles each micro-batch itself (``foreachBatch``) reads the tables of the
micro-batch before and writes its own. Every attempt at a micro-batch has its own
folder and counts once it is finished, so a repeated micro-batch starts
from the same state and nothing is lost or counted twice.

Lines arrive in order of ``recv_ts`` within a stream, and a redelivery repeats the
``recv_ts`` of its first delivery. So to recognise redeliveries and to close seconds, it
is enough to remember each stream's last second, however long the stream is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.functions.parse import strict_long
from trisk.operators.frequency import MICROS_PER_SECOND, utc_floor
from trisk.runtime import finished_folders, mark_finished, parameter_table

LAST_ROWS = "stream_id bigint, second timestamp, seq bigint"
# Lines that one task compares with each other, about 150 MB in memory.
LINES_PER_TASK = 500_000


class Step:
    """The tables that one finished micro-batch left; all empty before the first."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark, self.folder = spark, folder

    def table(self, name: str, schema: str) -> DataFrame:
        if self.folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


class Steps:
    """All steps of one job below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def before(self, batch_id: int) -> Step:
        """The step of the micro-batch before; found without listing all others."""
        found = finished_folders(self.spark, f"{self.path}/batch_id={batch_id - 1}/attempt=*")
        return Step(self.spark, found[0] if found else None)

    def finished(self, before: int | None = None) -> list[Step]:
        """One finished attempt of every micro-batch (or of those ``before`` one), in order."""
        by_batch = {int(f.rsplit("batch_id=", 1)[1].split("/")[0]): f
                    for f in finished_folders(self.spark, f"{self.path}/batch_id=*/attempt=*")}
        return [Step(self.spark, by_batch[n]) for n in sorted(by_batch) if before is None or n < before]

    def last(self) -> Step:
        return (self.finished() or [Step(self.spark, None)])[-1]

    def begin(self, batch_id: int) -> Step:
        """A new attempt at a micro-batch; write its tables, then :meth:`finish` it."""
        return Step(self.spark, f"{self.path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    def finish(self, step: Step) -> None:
        mark_finished(self.spark, step.folder)


def union_of(steps: list[Step], name: str, schema: str) -> DataFrame:
    """One table over several steps, read together."""
    if not steps:
        raise ValueError("no steps to read")
    return steps[0].spark.read.schema(schema).parquet(*[f"{s.folder}/{name}" for s in steps])


def tasks_for(lines: DataFrame) -> int:
    """Number of tasks among which ``lines`` are spread, so that none compares more than :data:`LINES_PER_TASK`."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))


def new_deliveries(batch: DataFrame, before: Step) -> DataFrame:
    """``stream_id, second, seq, item`` of the lines that are no redeliveries; ``item`` is null for an invalid line.

    Nearly every line is new, so lines are spread before they are compared. Otherwise each
    task would first hold all lines of its part of the input. A larger micro-batch is spread
    over more tasks, so a task needs no more memory for it.
    """
    rows = (batch.select("stream_id", utc_floor(F.col("recv_ts"), MICROS_PER_SECOND).alias("second"), "seq",
                         strict_long(F.col("line")).alias("item"))
            .repartition(tasks_for(batch), "stream_id", "seq").dropDuplicates(["stream_id", "seq"]))
    return rows.join(before.table("last_rows", LAST_ROWS).drop("second"), ["stream_id", "seq"], "left_anti")


def last_rows(rows: DataFrame, before: Step) -> DataFrame:
    """The deliveries of each stream's last second, to be stored as ``last_rows``."""
    known = before.table("last_rows", LAST_ROWS).unionByName(rows.select("stream_id", "second", "seq"))
    # One row per stream.
    last = parameter_table(known.groupBy("stream_id").agg(F.max("second").alias("second")))
    return known.join(last, ["stream_id", "second"]).select("stream_id", "second", "seq")
