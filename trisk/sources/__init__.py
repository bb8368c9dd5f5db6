"""Readers for the input tables and landed text."""

from trisk.sources.edges import (
    edge_line_rejects,
    graph_rows,
    parse_edge_lines,
    read_edge_list,
)
from trisk.sources.items import (
    item_line_rejects,
    parse_item_lines,
    read_item_stream,
    stream_items,
)
from trisk.sources.tables import read_table

__all__ = [
    "edge_line_rejects",
    "graph_rows",
    "item_line_rejects",
    "parse_edge_lines",
    "parse_item_lines",
    "read_edge_list",
    "read_item_stream",
    "read_table",
    "stream_items",
]
