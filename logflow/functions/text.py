"""Text column expressions: byte decoding, control-character trimming, tokenizing.

Tokenizing follows the classic line-splitting rule of JVM text jobs: an empty
line yields one empty token, trailing delimiters are dropped, a line made only
of delimiters yields no token, and leading or doubled delimiters yield empty
tokens. Spark's ``split`` keeps trailing empty tokens, so the rule is built
from ``split`` plus a trailing-delimiter strip.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
COMMA = ","
TAB = "\t"

_REGEX_META = set(".$|()[]{}^?*+\\")


def _regex_literal(delimiter: str) -> str:
    """Regex matching ``delimiter`` literally; plain characters stay plain so the
    JVM can take its single-character split fast path."""
    if len(delimiter) == 1 and delimiter not in _REGEX_META:
        return delimiter
    return re.escape(delimiter) if len(delimiter) == 1 else "\\Q" + delimiter + "\\E"


def decode_utf8(col: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid byte sequence becoming U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def trim_control(col: Column | str) -> Column:
    """Remove leading and trailing characters U+0000..U+0020 (spaces, tabs, CR, LF, NUL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_tokens(col: Column | str, delimiter: str = SPACE) -> Column:
    """Split a line into an array of tokens with JVM ``String.split`` semantics.

    ``""`` gives ``[""]``; otherwise trailing delimiters are removed, a line
    left empty gives ``[]`` and the rest is cut at every delimiter, keeping
    empty tokens from leading or adjacent delimiters. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    lit_re = _regex_literal(delimiter)
    stripped = F.regexp_replace(c, "(?:" + lit_re + ")+\\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, lit_re)))


def delimiter_for_path(path: Column | str) -> Column:
    """Delimiter implied by a landed file's suffix: .csv comma, .tsv tab, .txt space."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.endswith(".csv"), F.lit(COMMA))
            .when(p.endswith(".tsv"), F.lit(TAB))
            .when(p.endswith(".txt"), F.lit(SPACE)))


def split_tokens_by_path(line: Column | str, path: Column | str) -> Column:
    """Tokens of a line using the delimiter its file suffix implies (NULL for other suffixes)."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.endswith(".csv"), split_tokens(line, COMMA))
            .when(p.endswith(".tsv"), split_tokens(line, TAB))
            .when(p.endswith(".txt"), split_tokens(line, SPACE)))
