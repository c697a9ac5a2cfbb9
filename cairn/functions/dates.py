"""Date parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import trim_blank

# Day-month-year with one- or two-digit day and month and a four-digit year.
CUSTOMER_DATE_FORMAT = "d-M-yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Order, ship and due dates arrive as yyyyMMdd numbers.
NUMERIC_DATE_FORMAT = "yyyyMMdd"


def _fail_or_null(parsed: Column, present: Column, raw: Column, label: str,
                  on_error: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError("on_error must be 'raise' or 'null'")
    message = F.concat(F.lit(f"{label}: not a calendar date: "), raw.cast("string"))
    # Parsing is slow: a valid date is parsed once.
    return F.coalesce(parsed, F.when(present, F.raise_error(message).cast("date")))


def parse_text_date(c: Column, fmt: str, label: str = "date", on_error: str = "raise") -> Column:
    """Parse trimmed text with ``fmt``; blank or NULL gives NULL.

    A non-blank value that is no calendar date fails the job, or gives NULL
    with ``on_error="null"``.
    """
    text = trim_blank(c)
    parsed = F.try_to_date(text, fmt)
    return _fail_or_null(parsed, text.isNotNull(), c, label, on_error)


def number_date_present(c: Column) -> Column:
    """True when a yyyyMMdd number is to be read as a date (exactly 8 digits)."""
    return c.isNotNull() & c.between(10000000, 99999999)


def parse_number_date(c: Column, label: str = "date", on_error: str = "raise") -> Column:
    """Read a yyyyMMdd number as a date.

    NULL, 0 and numbers that are not exactly 8 digits long give NULL.  An
    8-digit number that is no calendar date fails the job, or gives NULL with
    ``on_error="null"``.
    """
    present = number_date_present(c)
    parsed = F.when(present, F.try_to_date(c.cast("string"), NUMERIC_DATE_FORMAT))
    return _fail_or_null(parsed, present, c, label, on_error)


def null_after(c: Column, as_of: Column) -> Column:
    """Keep a date up to and including ``as_of``; later dates become NULL."""
    return F.when(c <= as_of, c)
