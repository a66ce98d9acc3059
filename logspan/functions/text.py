"""Taking a raw log line apart: tokens, level hits, payload and the shard's day.

A line is split on a delimiter regex the way ``java.lang.String.split`` does it:
inner and leading empty tokens are kept, trailing empty tokens are dropped, a line
with no delimiter match is one token (itself, even when empty), and a line made
only of delimiter matches has no tokens.  Every expression here is a built-in
Spark expression, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level pattern searched in every token by the level reports.
DEFAULT_LEVEL_REGEX = "(DEBUG)|(INFO)|(WARN)|(ERROR)"
# Level pattern of the error ranking.
ERROR_REGEX = "(ERROR)"
# Token delimiter of the shipped reports: one space.
DEFAULT_DELIMITER = " "
# Date in a shard file name such as app.2024-03-05.0.log.
SHARD_DAY_REGEX = r"(?:^|/)app\.([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """array<string>: every piece between delimiter matches, trailing empty pieces included."""
    return F.split(_col(line), delimiter, -1)


def drop_trailing_empty(pieces: Column | str) -> Column:
    """array<string>: ``pieces`` without its trailing empty pieces, following String.split."""
    pieces = _col(pieces)
    # 1-based position, counted from the end, of the last non-empty piece; 0 when all are empty.
    last_filled = F.array_position(F.reverse(F.transform(pieces, lambda p: p != "")), F.lit(True))
    return (
        F.when(F.size(pieces) <= 1, pieces)
        .when(last_filled == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(pieces, 1, F.size(pieces) - last_filled + 1))
    )


def tokenize(line: Column | str, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """array<string>: the line split at every match of ``delimiter``, trailing empty tokens dropped.

    As one expression this refers to the split several times; DataFrame operators
    that tokenize many lines project ``split_pieces`` first and apply
    ``drop_trailing_empty`` to that column, so each line is split once.
    """
    pieces = F.split(_col(line), delimiter, -1)
    # 1-based position, counted from the end, of the last non-empty piece; 0 when all are empty.
    last_filled = F.array_position(F.reverse(F.transform(pieces, lambda p: p != "")), F.lit(True))
    return (
        F.when(F.size(pieces) <= 1, pieces)
        .when(last_filled == 0, F.array().cast("array<string>"))
        .otherwise(F.slice(pieces, 1, F.size(pieces) - last_filled + 1))
    )


def level_hits(tokens: Column | str, level_regex: str = DEFAULT_LEVEL_REGEX) -> Column:
    """array<struct<token_no:int, level:string>>: one entry per token holding a match of ``level_regex``.

    The level is the token's leftmost match, case-sensitive; a token gives at most one hit.
    """
    regex = F.lit(level_regex)
    found = F.transform(
        _col(tokens),
        lambda t, i: F.struct((i + 1).cast("int").alias("token_no"), F.regexp_substr(t, regex).alias("level")),
    )
    return F.filter(found, lambda h: h["level"].isNotNull())


def hit_levels(tokens: Column | str, level_regex: str = DEFAULT_LEVEL_REGEX) -> Column:
    """array<string>: the level text of every hit of the line, in token order (repeats kept)."""
    regex = F.lit(level_regex)
    return F.filter(F.transform(_col(tokens), lambda t: F.regexp_substr(t, regex)), lambda x: x.isNotNull())


def payload(tokens: Column | str) -> Column:
    """The last token, NULL when the line has no tokens."""
    return F.try_element_at(_col(tokens), F.lit(-1))


def first_token(tokens: Column | str) -> Column:
    """The first token, NULL when the line has no tokens."""
    return F.try_element_at(_col(tokens), F.lit(1))


def shard_day(shard: Column | str) -> Column:
    """date: the YYYY-MM-DD after 'app.' in the shard's file name; NULL when absent or not a real date."""
    text = F.regexp_extract(_col(shard), SHARD_DAY_REGEX, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


# ---- line-level forms for a one-character delimiter --------------------------------
#
# With a delimiter that is one literal character, the tokens never need to be
# materialised: the first token is the text before the first delimiter, the
# payload is the text after the last delimiter once trailing delimiters are cut,
# and the level hits are one regex pass over the line that starts each match at a
# token start.  These forms give the same values as the token arrays above and stay
# in generated code.

_REGEX_SPECIAL = set(".[]{}()\\*+-?^$|&~")
# Level patterns made only of words, groups and alternatives cannot match a delimiter.
_WORDS_ONLY = re.compile(r"^[()|A-Za-z0-9_]+$")


def literal_delimiter(delimiter: str) -> str | None:
    """The character a delimiter regex stands for when it is one literal character, else None."""
    if len(delimiter) == 1 and delimiter not in _REGEX_SPECIAL:
        return delimiter
    if len(delimiter) == 2 and delimiter[0] == "\\" and delimiter[1] in _REGEX_SPECIAL:
        return delimiter[1]
    return None


def fast_path(delimiter: str, level_regex: str | None = None) -> str | None:
    """The delimiter character when the line-level forms apply, else None."""
    ch = literal_delimiter(delimiter)
    # A letter, digit or underscore could be part of a level word, so such delimiters need real tokens.
    if ch is None or ch in "\n\r" or ch.isalnum() or ch == "_":
        return None
    if level_regex is not None and not _WORDS_ONLY.match(level_regex):
        return None
    return ch


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "]\\^-[" else ch


def first_token_of_line(line: Column | str, ch: str) -> Column:
    """First token of the line split at ``ch``; NULL when the line is only delimiters."""
    ln = _col(line)
    trimmed = F.rtrim(ln, F.lit(ch))
    return F.when((trimmed == "") & (ln != ""), F.lit(None).cast("string")).otherwise(
        F.substring_index(ln, ch, 1)
    )


def payload_of_line(line: Column | str, ch: str) -> Column:
    """Last token of the line split at ``ch`` (trailing delimiters dropped); NULL when only delimiters."""
    ln = _col(line)
    trimmed = F.rtrim(ln, F.lit(ch))
    return F.when((trimmed == "") & (ln != ""), F.lit(None).cast("string")).otherwise(
        F.substring_index(trimmed, ch, -1)
    )


def hit_levels_of_line(line: Column | str, ch: str, level_regex: str) -> Column:
    """array<string>: the leftmost match of ``level_regex`` in every token holding one, in token order."""
    c = _class_char(ch)
    if re.search(level_regex, ""):
        # Tokens without a level word match too, so each match starts with its whole token.
        return F.regexp_extract_all(_col(line), F.lit(f"(?:^|{re.escape(ch)})[^{c}]*?({level_regex})"), F.lit(1))
    # Level words start with one of their own characters, so most of a line is passed over by that test alone.
    start = f"(?=[{''.join(sorted(set(level_regex) - set('()|')))}])" if _WORDS_ONLY.match(level_regex) else ""
    # A match takes the rest of its token along, so the next one is in a later token.
    found = F.regexp_extract_all(_col(line), F.lit(f"{start}({level_regex})[^{c}]*+"), F.lit(1))
    words = re.findall("[A-Za-z0-9_]+", level_regex) if _WORDS_ONLY.match(level_regex) else []
    if len(words) != 1:
        return found
    # Few lines hold the one word, and a plain search for it is much faster than the pattern.
    return F.when(~F.contains(_col(line), F.lit(words[0])), F.array().cast("array<string>")).otherwise(found)
