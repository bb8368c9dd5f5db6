"""Integer items from received stream lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.functions.parse import strict_long
from trisk.sources.tables import read_table, table_path


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Valid deliveries as ``stream_id, seq, recv_ts, item``.

    A line is valid when, trimmed of blanks, it is an optional sign and ASCII
    digits within 64 bits. Redeliveries are not removed here.
    """
    return (lines.select("stream_id", "seq", "recv_ts", strict_long(F.col("line")).alias("item"))
            .where(F.col("item").isNotNull()))


def stream_items(spark: SparkSession, root: str, with_time: bool = False) -> DataFrame:
    """Items of every stream: valid lines once per ``(stream_id, seq)``.

    Redeliveries repeat a row exactly, so one row per key is kept. The
    deduplication shuffles on ``(stream_id, seq)``, which spreads a hot item
    evenly; later aggregations by item then pre-aggregate map-side.
    """
    cols = ["stream_id", "seq", "item"] + (["recv_ts"] if with_time else [])
    lines = read_table(spark, root, "item_lines")
    return parse_item_lines(lines).select(*cols).dropDuplicates(["stream_id", "seq"])


def item_line_rejects(lines: DataFrame) -> DataFrame:
    """Deliveries whose line is not a valid integer, once per ``(stream_id, seq)``."""
    return (lines.where(strict_long(F.col("line")).isNull())
            .select("stream_id", "seq", "recv_ts", "line")
            .dropDuplicates(["stream_id", "seq"]))


def read_item_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """``item_lines`` as a streaming DataFrame (file source over the table's files).

    A micro-batch takes at most ``max_files_per_trigger`` files, so a long backlog is read in steps.
    """
    schema = read_table(spark, root, "item_lines").schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(table_path(root, "item_lines") + "*"))


def read_socket_items(spark: SparkSession, host: str, port: int, stream_id: int) -> DataFrame:
    """Lines from a live TCP feed as a streaming DataFrame ``stream_id, recv_ts, line``.

    The socket source stamps each line with its arrival time but carries no
    sequence number, so redeliveries cannot be told apart, and it cannot
    replay after a failure. Use it for live monitoring; land the lines in a
    table (with sequence numbers) for anything that must be exact.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.lit(stream_id).cast("bigint").alias("stream_id"),
                    F.col("timestamp").alias("recv_ts"), F.col("value").alias("line")))
