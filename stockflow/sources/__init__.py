"""Readers and writers for the inventory tables and the analytic outputs."""

from stockflow.sources.tables import InventoryTables, read_table

__all__ = ["InventoryTables", "read_table"]
