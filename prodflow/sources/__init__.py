"""Readers of the flow's tables, files, catalog tables and streams."""
