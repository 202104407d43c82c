"""Column-level functions.

Calendar parts are computed from epoch arithmetic, not from the session time zone, so every
result is in UTC whatever ``spark.sql.session.timeZone`` the caller's session uses.  Dates
(``DateType``) carry no time zone, so ``year``, ``month``, ``weekofyear`` and ``dayofweek`` over
them are zone-free as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# White space at either end of a value, by Unicode rules.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove white space (Unicode rules) at both ends."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def cast_id(c: Column | str) -> Column:
    """Coerce an id to a long; text that is not an integer gives NULL instead of an error."""
    return _col(c).try_cast("long")


def doc_id_from_link(c: Column | str) -> Column:
    """Document id of a link: the text trimmed of white space, read as a number only when it then
    consists of the digits 0-9 alone.  ``''``, NULL, ``'7.0'``, ``'x'`` and ``'n/a'`` link to
    nothing; a number too large for a long links to nothing as well."""
    trimmed = trim_space(c)
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("long"))


def strict_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date when it is zero-padded and a real calendar date, else NULL.

    ``''``, ``'1999-02-30'`` and ``'1999-7-4'`` give NULL rather than an error, with ANSI mode on
    or off."""
    c = _col(c)
    return F.when(
        c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd")
    )


def parse_release_date(c: Column | str) -> Column:
    """Release date text to a date; unreadable text gives NULL and the row stays."""
    return strict_date(c)


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of month of a date."""
    c = _col(c)
    return F.year(c), F.month(c), F.dayofmonth(c)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds (a number, or digits held as text) to a timestamp instant."""
    return F.timestamp_seconds(_col(c).try_cast("long"))


def utc_date_of_seconds(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_of_seconds(c: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.floor(F.pmod(_col(c), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_date_of_ts(c: Column | str) -> Column:
    """UTC calendar date of a timestamp: ``[00:00, next 00:00)``, midnight starting its day."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def hour_start_utc(c: Column | str) -> Column:
    """Start of the UTC clock hour holding a timestamp."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def day_and_hour(seconds: Column | str) -> tuple[Column, Column]:
    """UTC day of month (1-31) and hour (0-23) of epoch seconds."""
    return F.dayofmonth(utc_date_of_seconds(seconds)), utc_hour_of_seconds(seconds)


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number (1-53) of a date; 2016-01-01 is week 53."""
    return F.weekofyear(_col(date))


def day_of_week(date: Column | str) -> Column:
    """Day of week of a date, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(date))


def day_key(date: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date, the name of a day's changeset."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def shift_days(date: Column | str, n: int) -> Column:
    """The date ``n`` days later (earlier for negative ``n``)."""
    return F.date_add(_col(date), n)


def day_span(lo: Column | str, hi: Column | str) -> Column:
    """Number of calendar days from ``lo`` to ``hi``, both included."""
    return F.datediff(_col(hi), _col(lo)) + F.lit(1)


def join_words(c: Column | str) -> Column:
    """Join an array of strings with single spaces, skipping NULL elements."""
    return F.concat_ws(" ", _col(c))


def json_field(c: Column | str, path: str) -> Column:
    """A field of JSON text by JSON path, e.g. ``$.id``."""
    return F.get_json_object(_col(c), path)


def to_json_line(c: Column | str) -> Column:
    """Serialise a struct onto one line of JSON, NULL fields included."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def normalize_keyword(c: Column | str) -> Column:
    """Keyword for counting: outer white space removed, lower-cased; NULL when nothing is left."""
    v = F.lower(trim_space(c))
    return F.when(F.length(v) > 0, v)


def normalize_tag(c: Column | str) -> Column:
    """User tag for counting: outer white space removed, inner runs of white space made one
    space, lower-cased; NULL when nothing is left."""
    v = F.lower(F.regexp_replace(trim_space(c), _INNER_SPACE_RUN, " "))
    return F.when(F.length(v) > 0, v)


def canonical_title(c: Column | str) -> Column:
    """Catalog title with a trailing article moved to the front.

    ``'Lantern, The (1994)'`` becomes ``'The Lantern (1994)'``: a ``, The``, ``, A`` or ``, An``
    standing just before the first ``' ('`` is moved to the front, followed by one space.
    Titles without such an article are returned as they are."""
    c = _col(c)
    head = F.substring_index(c, " (", 1)
    has_paren = F.instr(c, " (") > 0
    tail = F.when(has_paren, F.substr(c, F.length(head) + F.lit(1)))
    article = F.regexp_extract(head, r", (The|A|An)$", 1)
    base = F.regexp_replace(head, r", (The|A|An)$", "")
    moved = F.concat(article, F.lit(" "), base, F.coalesce(tail, F.lit("")))
    return F.when(has_paren & (F.length(article) > 0), moved).otherwise(c)
