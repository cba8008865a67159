"""Text expressions for fixed-width records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as whitespace (tab, no-break space,
# the Unicode spaces ...). Record fields are stripped of exactly this set.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def cut(record: Column, start: int, end: int) -> Column:
    """The characters ``[start:end)`` of a record (0-based, half-open); '' past the end."""
    return F.substring(record, start + 1, end - start)


def strip_ws(value: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces included."""
    return F.btrim(value, F.lit(WHITESPACE))


def blank_to_null(value: Column) -> Column:
    """Strip spaces and turn what is left empty into NULL."""
    return F.nullif(F.trim(value), F.lit(""))


def pad_text(value: Column, width: int, field: str) -> Column:
    """Left-align text in a field of ``width`` characters, NULL as spaces.

    A value longer than the field stops the job with an error naming the field,
    instead of writing a truncated or shifted line.
    """
    text = F.coalesce(value, F.lit(""))
    return F.when(
        F.length(text) > width,
        F.raise_error(F.concat(F.lit(f"value too wide for field {field} ({width}): "), text)),
    ).otherwise(F.rpad(text, width, " "))
