"""Reading and writing: tables of lines and settings, text shards, saved reports, rolled log files."""

from logspan.sources.tables import (
    GENERATOR_RUNS_SCHEMA,
    INTERVAL_SETS_SCHEMA,
    LEVEL_RANGES_SCHEMA,
    LOG_LINES_SCHEMA,
    LOG_RECORDS_SCHEMA,
    REPORT_LINES_SCHEMA,
    REPORT_SETTINGS_SCHEMA,
    read_table,
)

__all__ = [
    "GENERATOR_RUNS_SCHEMA",
    "INTERVAL_SETS_SCHEMA",
    "LEVEL_RANGES_SCHEMA",
    "LOG_LINES_SCHEMA",
    "LOG_RECORDS_SCHEMA",
    "REPORT_LINES_SCHEMA",
    "REPORT_SETTINGS_SCHEMA",
    "read_table",
]
