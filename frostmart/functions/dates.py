"""Sale-date parsing for exports that mix ISO and day-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = "____-__-__"
DAY_FIRST_SHAPE = "__/__/____"
ISO_PATTERN = "yyyy-MM-dd"
DAY_FIRST_PATTERN = "dd/MM/yyyy"


def is_iso_shape(c: Column) -> Column:
    """Ten characters with '-' at positions 5 and 8."""
    return c.like(ISO_SHAPE)


def is_day_first_shape(c: Column) -> Column:
    """Ten characters with '/' at positions 3 and 6."""
    return c.like(DAY_FIRST_SHAPE)


def date_shape(c: Column) -> Column:
    """'iso', 'br' or 'outro'; NULL for a NULL cell."""
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_iso_shape(c), F.lit("iso"))
        .when(is_day_first_shape(c), F.lit("br"))
        .otherwise(F.lit("outro"))
    )


_DIGITS = "0123456789"


def _iso_text(c: Column, shape: str) -> Column:
    """The ISO text of a shaped date: day-first text is reordered."""
    if shape == "iso":
        return c
    return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))


def _parse(c: Column, shape: str, on_error: str) -> Column:
    # Digits everywhere but the separators, then a plain date cast: the cast
    # is NULL exactly for impossible dates such as 2026-02-30.
    separators = "--" if shape == "iso" else "//"
    digits_only = F.translate(c, _DIGITS, "") == F.lit(separators)
    parsed = F.when(digits_only, _iso_text(c, shape).try_cast("date"))
    if on_error == "null":
        return parsed
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")
    pattern = ISO_PATTERN if shape == "iso" else DAY_FIRST_PATTERN
    message = F.concat(F.lit(f"invalid date for pattern {pattern}: "), c)
    return F.coalesce(parsed, F.raise_error(message).cast("date"))


def parse_mixed_date(c: Column, on_error: str = "fail") -> Column:
    """ISO or day-first text to a date; any other shape is NULL.

    A text of a known shape that is not a real date (31/02/2026) fails the
    job by default, independent of the session's ANSI setting; pass
    `on_error="null"` to turn it into NULL instead.
    """
    return (
        F.when(is_iso_shape(c), _parse(c, "iso", on_error))
        .when(is_day_first_shape(c), _parse(c, "br", on_error))
        .otherwise(F.lit(None).cast("date"))
    )


def strict_iso_date(c: Column) -> Column:
    """ISO date text to a date; a non-NULL value that is not one fails the job."""
    parsed = F.try_to_date(c, ISO_PATTERN)
    message = F.concat(F.lit("invalid ISO date: "), c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(message).cast("date")
    )


def format_date(c: Column, pattern: str = ISO_PATTERN) -> Column:
    """Date to ISO or day-first text."""
    return F.date_format(c, pattern)
