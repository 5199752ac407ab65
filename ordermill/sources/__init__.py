"""Readers for the landed order feed: catalog tables of lines and files, or raw CSV files."""

from ordermill.sources.feed import read_table, read_feed, data_lines, first_lines, strip_cr

__all__ = ["read_table", "read_feed", "data_lines", "first_lines", "strip_cr"]
