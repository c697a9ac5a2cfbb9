"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_blank(c: Column) -> Column:
    """Strip leading and trailing spaces; an empty result becomes NULL.

    Only the space character is stripped (tabs and line ends stay).
    """
    return F.nullif(F.trim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for a non-NULL value that is empty or only spaces."""
    return c.isNotNull() & (F.trim(c) == F.lit(""))


def has_outer_spaces(c: Column) -> Column:
    """True when the value differs from itself with outer spaces removed."""
    return c != F.trim(c)


def fold(c: Column) -> Column:
    """Comparison key for text that must match ignoring case.

    Stored values keep their spelling; joins and groupings compare the
    folded form instead.
    """
    return F.lower(c)


def strip_prefix_ci(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched ignoring case."""
    return (F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1)))
            .otherwise(c))


def remove_all(c: Column, text: str) -> Column:
    """Delete every occurrence of ``text``."""
    return F.replace(c, F.lit(text), F.lit(""))


def split_product_key(c: Column) -> tuple[Column, Column]:
    """Split a source product key ``CC-SS-<number>``.

    Returns the category id (characters 1-5 with ``-`` turned into ``_``) and
    the product number (character 7 onwards, empty when the key is shorter).
    """
    category = F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))
    number = F.substr(c, F.lit(7))
    return category, number
