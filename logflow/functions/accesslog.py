"""Column expressions that take an access-log line apart.

A line has five tab-separated fields: client address, ``yyyy-MM-dd HH:mm:ss``
time, quoted request ``"METHOD /path PROTO"``, status code and referer. The
expressions are flat (``split``, ``get`` and regular expressions, no nested
re-splitting), and every value that could be malformed is parsed with a
``try_`` function, so an expression evaluated early on a rejected line (as
Catalyst may do when it pushes a filter down) yields NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\t"
MIN_FIELDS = 5

# At least five tab-separated fields once trailing empty fields are dropped:
# four tabs, then a non-tab character somewhere after them.
FIVE_FIELDS_PATTERN = r"^([^\t]*\t){4}\t*[^\t]"
# Exactly yyyy-MM-dd HH:mm:ss with ASCII digits and in-range clock fields;
# the calendar date itself is checked by try_make_timestamp.
LOG_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# The request holds a second space-separated piece (the url).
REQUEST_URL_PATTERN = r"^[^ ]* +[^ ]"
# A signed decimal integer in ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Course page prefix and the id rule for the third '/'-separated url piece.
COURSE_URL_PREFIX = "/class"
COURSE_PIECE_PATTERN = r"^([+-]?[0-9]+)\.[^.]*\z"
# Referring host after collapsing '//' to '/': the piece after the first '/',
# provided something other than '/' follows it.
REFERER_HOST_PATTERN = r"^[^/]*/([^/]*)/+[^/]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_min_fields(line: Column | str) -> Column:
    """True when the line has at least five fields after dropping trailing empty ones."""
    return _col(line).rlike(FIVE_FIELDS_PATTERN)


def log_field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of the tab-separated line, NULL when absent."""
    return F.get(F.split(_col(line), FIELD_SEPARATOR), F.lit(index))


def parse_log_time(text: Column | str) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss`` UTC time, NULL unless it is exactly that and real."""
    t = _col(text)
    part = lambda start, length: F.substring(t, start, length).try_cast("int")
    made = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                part(18, 2).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(t.rlike(LOG_TIME_PATTERN), made)


def compact_log_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rewritten as ``yyyyMMddHHmmss`` (meaningful once the time is valid)."""
    t = _col(text)
    return F.concat(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2),
                    F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2))


def request_url(request: Column | str) -> Column:
    """Piece 2 of the request split on single spaces; NULL when there is none."""
    r = _col(request)
    return F.when(r.rlike(REQUEST_URL_PATTERN), F.get(F.split(r, " "), F.lit(1)))


def parse_status(text: Column | str) -> Column:
    """Status code as INT when the text is a signed ASCII integer that fits, else NULL."""
    s = _col(text)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def course_id_from_url(url: Column | str, prefix: str = COURSE_URL_PREFIX) -> Column:
    """Course id named by a request url.

    0 when the url does not start with ``prefix``; otherwise the third
    '/'-separated piece must wholly match ``<int>.<suffix>`` and the integer
    must fit an INT, else NULL (a malformed course url).
    """
    u = _col(url)
    piece = F.get(F.split(u, "/"), F.lit(2))
    parsed = F.when(piece.rlike(COURSE_PIECE_PATTERN),
                    F.regexp_extract(piece, COURSE_PIECE_PATTERN, 1).try_cast("int"))
    return F.when(~u.startswith(prefix), F.lit(0)).otherwise(parsed)


def referer_host(referer: Column | str) -> Column:
    """Referring host of a referer: collapse '//' to '/', then the piece after the first '/'.

    Empty string when there is none. Quotes are never stripped; case and port are kept.
    """
    return F.regexp_extract(F.replace(_col(referer), F.lit("//"), F.lit("/")),
                            REFERER_HOST_PATTERN, 1)


def search_term(referer: Column | str) -> Column:
    """Search text of a referer: what follows its first '=', without one trailing quote,
    trailing carriage returns and surrounding spaces. NULL when there is no '='."""
    r = _col(referer)
    after = F.regexp_extract(r, r"(?s)^[^=]*=(.*)\z", 1)
    tail_cleaned = F.regexp_replace(after, "\r*\"?\r*\\z", "")
    return F.when(F.instr(r, "=") > 0, F.trim(tail_cleaned))
