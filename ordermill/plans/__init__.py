"""Whole jobs: a full load of the feed, its sinks and incremental variants."""
