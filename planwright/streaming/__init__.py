"""Streaming loads of cell exports, and totals kept current from them."""

from planwright.streaming.ingest import cell_stream, read_ingested, start_cell_ingest
from planwright.streaming.node_totals import read_node_totals, start_node_totals

__all__ = ["cell_stream", "read_ingested", "read_node_totals", "start_cell_ingest", "start_node_totals"]
