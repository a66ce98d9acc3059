"""Column -> Column building blocks: tokens, level hits, payloads, times, layouts, patterns, draws."""

from logspan.functions.text import (
    DEFAULT_DELIMITER,
    DEFAULT_LEVEL_REGEX,
    ERROR_REGEX,
    first_token,
    hit_levels,
    level_hits,
    payload,
    shard_day,
    tokenize,
)
from logspan.functions.times import (
    TIME_OF_DAY_REGEX,
    format_time_of_day,
    parse_time_of_day,
)
from logspan.functions.layout import parse_layout, render_line

__all__ = [
    "DEFAULT_DELIMITER",
    "DEFAULT_LEVEL_REGEX",
    "ERROR_REGEX",
    "TIME_OF_DAY_REGEX",
    "first_token",
    "format_time_of_day",
    "hit_levels",
    "level_hits",
    "parse_layout",
    "parse_time_of_day",
    "payload",
    "render_line",
    "shard_day",
    "tokenize",
]
