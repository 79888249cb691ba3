"""Schemas, readers and writers for tables, CSV deliveries and JSON exports."""
