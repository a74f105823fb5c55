"""Incremental ingest, table-to-table streams and the triggered lakehouse refresh."""
