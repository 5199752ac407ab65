"""ordermill: a Spark-native batch and streaming engine for raw order feeds.

The engine turns landed CSV order files into a typed, validated and
deduplicated detail table plus a monthly category summary, and offers the
audits, reports and incremental loads a data team runs around that job.
Everything is expressed with DataFrame operations so Catalyst plans it and the
same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
