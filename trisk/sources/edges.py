"""Edge rows: the ``edges`` table and landed edge-list text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trisk.functions.parse import edge_fields
from trisk.runtime import parameter_table
from trisk.sources.tables import read_table


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Valid edge-list lines as typed rows ``graph_id, file_name, line_no, src, dst``.

    A line is valid when its first two comma-separated fields are strict
    64-bit integers (see :func:`trisk.functions.parse.edge_fields`). Nothing
    is reordered or deduplicated: repeats, reversals and self-loops each keep
    their own row.
    """
    src, dst = edge_fields(F.col("line"))
    return (lines.select("graph_id", "file_name", "line_no", src.alias("src"), dst.alias("dst"))
            .where(F.col("src").isNotNull()))


def edge_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that :func:`parse_edge_lines` rejects, copied verbatim."""
    src, _ = edge_fields(F.col("line"))
    return lines.where(src.isNull()).select("graph_id", "file_name", "line_no", "line")


def read_edge_list(spark: SparkSession, path: str, graph_id: int | None = None) -> DataFrame:
    """Read plain-text edge-list files (one ``u,v`` per line, no header).

    Returns ``graph_id, src, dst`` for the valid lines; invalid lines are
    dropped here (use :func:`edge_line_rejects` on landed lines to keep them).
    """
    src, dst = edge_fields(F.col("value"))
    return (spark.read.text(path)
            .select(F.lit(graph_id).cast("bigint").alias("graph_id"), src.alias("src"),
                    dst.alias("dst"))
            .where(F.col("src").isNotNull()))


def graph_rows(spark: SparkSession, root: str, graph_ids: DataFrame | None = None) -> DataFrame:
    """Valid edge rows of every graph: ``graph_id, src, dst``.

    Graphs stored as a table (``graphs.fmt = 'table'``) take their ``edges``
    rows with both endpoints present; text graphs (``fmt = 'text'``) take the
    valid lines of ``edge_lines``. Repeats, reversals and self-loops are kept;
    :func:`trisk.operators.graph.canonical_edges` removes them.
    """
    graphs = parameter_table(read_table(spark, root, "graphs").select("graph_id", "fmt"))
    if graph_ids is not None:
        graphs = graphs.join(graph_ids.select("graph_id").distinct(), "graph_id", "left_semi")
    table_ids = graphs.where(F.col("fmt") == "table").select("graph_id")
    text_ids = graphs.where(F.col("fmt") == "text").select("graph_id")
    table_rows = (read_table(spark, root, "edges")
                  .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                  .join(table_ids, "graph_id", "left_semi")
                  .select("graph_id", "src", "dst"))
    text_rows = (parse_edge_lines(read_table(spark, root, "edge_lines")
                                  .join(text_ids, "graph_id", "left_semi"))
                 .select("graph_id", "src", "dst"))
    return table_rows.unionByName(text_rows)
