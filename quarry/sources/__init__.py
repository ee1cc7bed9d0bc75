"""Readers and writers: stored tables, CSV, text files and report sinks."""

from quarry.sources.sinks import csv_sink, read_csv, sectioned_report_sink, text_sink
from quarry.sources.tables import read_table, table_path

__all__ = ["csv_sink", "read_csv", "read_table", "sectioned_report_sink", "table_path", "text_sink"]
