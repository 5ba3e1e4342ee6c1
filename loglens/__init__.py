"""loglens: web access-log analytics on Spark.

Parses JSON log records, counts hits by client IP, request, user agent,
referrer host and search keyword, and publishes the counts as count files or
date-partitioned report snapshots. Every step is a DataFrame transform made
of built-in Spark expressions.
"""

__version__ = "0.1.0"
