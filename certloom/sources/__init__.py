"""Reading and writing the training-compliance tables."""

from certloom.sources.tables import Tables, read_table, write_snapshot

__all__ = ["Tables", "read_table", "write_snapshot"]
