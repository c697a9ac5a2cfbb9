"""Load guards: values a warehouse column cannot hold fail the load.

The guards raise inside the Spark job, so the write that consumes them
aborts and the previously published table stays in place.  They do not
depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.schemas import MAX_TEXT_LENGTH


def int_or_fail(c: Column, label: str) -> Column:
    """Cast to INT, failing the job for a value outside the INT range."""
    message = F.concat(F.lit(f"{label}: value out of INT range: "), c.cast("string"))
    # A value that fits is computed once, however long its expression is.
    return F.coalesce(c.try_cast("int"), F.when(c.isNotNull(), F.raise_error(message).cast("int")))


def text_or_fail(c: Column, label: str, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """Keep the text, failing the job when it is longer than ``max_length`` characters."""
    message = F.concat(F.lit(f"{label}: text longer than {max_length} characters: "), c)
    return (F.when(F.char_length(c) > max_length, F.raise_error(message).cast("string"))
            .otherwise(c))
