"""Ingest and analysis of laptop product records on Spark."""
