"""Fixed-width record files read as typed tables, driven by a layout.

Lines arrive as rows of a line table (``file_path``, ``line_no``, ``record``) or
from :func:`read_text_lines`. One ``select`` cuts every field with
``substring``: text keeps its padding, implied decimals become ``DECIMAL``, and
FILLERs give no column. Checks of width and digits are part of the same
expressions, so column pruning cannot drop them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.functions.text import cut
from posledger.sources.copybook import LayoutField, record_width


def implied_value(text: Column, width: int) -> Column:
    """``width`` digits with two implied decimals as ``DECIMAL(width, 2)``; NULL otherwise."""
    return F.when(
        text.rlike(f"^[0-9]{{{width}}}$"),
        (text.cast(f"decimal({width},0)") / F.lit(100)).cast(f"decimal({width},2)"),
    )


def field_columns(layout: Sequence[LayoutField], record: Column) -> dict[str, Column]:
    """Column expressions for the non-FILLER fields of a layout, in order."""
    cols = {}
    for f in layout:
        if f.is_filler:
            continue
        raw = cut(record, f.offset, f.offset + f.width)
        cols[f.column] = raw if f.kind == "text" else implied_value(raw, f.width)
    return cols


def fits_layout(layout: Sequence[LayoutField], record: Column) -> Column:
    """True when a record has the layout's exact width and digits in every money field."""
    ok = F.coalesce(F.length(record), F.lit(0)) == record_width(layout)
    for f in layout:
        if f.kind == "implied" and not f.is_filler:
            ok = ok & cut(record, f.offset, f.offset + f.width).rlike(f"^[0-9]{{{f.width}}}$")
    return ok


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A line stored twice (same file_path and line_no) kept once."""
    return lines.select("file_path", "line_no", "record").distinct()


def read_fixed_width(lines: DataFrame, layout: Sequence[LayoutField], keep: Sequence[str] = ("file_path", "line_no"),
                     record: str = "record", check_layout: bool = True) -> DataFrame:
    """Rows of the lines that fit the layout, one typed column per non-FILLER field.

    With ``check_layout`` a layout that no line fits (exact width and digits in
    every money field) is refused with ``ValueError`` when there are lines at
    all: reading records with the wrong layout would otherwise give plausible
    but wrong values, or silently nothing. The check stops at the first fitting
    line.
    """
    rec = F.col(record)
    fits = fits_layout(layout, rec)
    if check_layout and not lines.where(fits).limit(1).collect():
        if lines.limit(1).collect():
            raise ValueError(f"no record fits the layout ({record_width(layout)} characters, "
                             f"digits in every money field)")
    fitted = lines.where(fits)
    return fitted.select(*keep, *[c.alias(n) for n, c in field_columns(layout, rec).items()])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a line table: file_path, split offset, a per-split ordinal and record.

    ``_metadata.file_block_start`` with a monotonically increasing id taken at
    the scan orders the lines of a file even when it is read as several splits.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_id"),
        F.col("value").alias("record"),
    )
