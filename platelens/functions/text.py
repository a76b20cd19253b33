"""Column expressions over text: number parsing, case folding, URL building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_float(c: str | Column) -> Column:
    """Text trimmed of spaces, as a 32-bit float when it is a plain decimal, else NULL.

    ``'12g'``, ``'1,034'``, ``'n/a'`` and ``''`` give NULL; no cast can raise.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("float"))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(c), r"(?U)\A\s+|\s+\z", "")


def form_encode(c: str | Column) -> Column:
    """Form-encode text for a query string.

    Letters, digits, ``.``, ``-`` and ``_`` stay, a space becomes ``+`` and every
    other UTF-8 byte becomes ``%XX``. Spark's ``url_encode`` leaves ``*`` as is,
    so it is encoded afterwards.
    """
    return F.replace(F.url_encode(_col(c)), F.lit("*"), F.lit("%2A"))


def utc_hour(ts: str | Column) -> Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
