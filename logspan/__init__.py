"""logspan: log analytics on Spark.

Reads application log lines (raw text shards or a table of lines), takes each
line apart with built-in Spark expressions, and produces the per-interval,
per-level, error-ranking, level-total and longest-payload reports, plus the
data-quality, ingestion, streaming and synthetic-log jobs built around them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
