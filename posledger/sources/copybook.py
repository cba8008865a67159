"""Record layouts written as COBOL copybooks.

A layout is a level-01 record of elementary fields, each ``PIC X(n)`` (text of
``n`` characters) or ``PIC 9(n)V99`` (``n + 2`` digits with two implied
decimals). ``FILLER`` fields take width but give no column. Any other picture
clause is refused. Comment lines carry ``*`` in column 7.

:func:`copybook_fields` resolves every layout of a copybooks table into fields
with offset, width and kind as a Spark job; :func:`layout_of` brings one
layout's handful of fields to the driver to build a scan or an export.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVEL = r"^\s*([0-9]{2})\s"
NAME = r"^\s*[0-9]{2}\s+([A-Za-z0-9][A-Za-z0-9_-]*)"
PICTURE = r"(?i)\sPIC(?:TURE)?\s+(?:IS\s+)?([^\s.]+(?:\.[^\s.]+)*)\.?\s*$"
TEXT_PIC = r"^[Xx]\(([0-9]+)\)$"
IMPLIED_PIC = r"^9\(([0-9]+)\)[Vv]99$"


@dataclass(frozen=True)
class LayoutField:
    name: str
    offset: int
    width: int
    kind: str  # 'text' or 'implied'

    @property
    def is_filler(self) -> bool:
        return self.name.upper() == "FILLER"

    @property
    def column(self) -> str:
        return column_name(self.name)


def column_name(name: str) -> str:
    """A layout field name as a column name: lower case, '-' as '_'."""
    return name.lower().replace("-", "_")


def copybook_lines(copybooks: DataFrame) -> DataFrame:
    """Each layout's text split into numbered lines, comments and blank lines removed."""
    lines = copybooks.select(
        "layout_name", F.posexplode(F.split(F.col("copybook"), r"\r?\n")).alias("line_pos", "line"))
    return lines.where((F.substring("line", 7, 1) != "*") & (F.trim("line") != ""))


def copybook_fields(copybooks: DataFrame) -> DataFrame:
    """One row per elementary field of every layout, FILLERs included, in order.

    Columns: layout_name, seq (1-based), name, offset (0-based), width, kind
    ('text', 'implied', or NULL for a picture clause that is not supported) and
    record_width (the layout's total width). The windows run per layout over a
    few dozen field rows.
    """
    lines = copybook_lines(copybooks).select(
        "layout_name", "line_pos",
        F.regexp_extract("line", LEVEL, 1).alias("level"),
        F.regexp_extract("line", NAME, 1).alias("name"),
        F.regexp_extract("line", PICTURE, 1).alias("pic"),
    )
    fields = lines.where((F.col("level") != "") & (F.col("level") != "01"))
    text_n = F.regexp_extract("pic", TEXT_PIC, 1)
    implied_n = F.regexp_extract("pic", IMPLIED_PIC, 1)
    fields = fields.select(
        "layout_name", "line_pos", "name",
        F.when(text_n != "", F.lit("text")).when(implied_n != "", F.lit("implied")).alias("kind"),
        F.when(text_n != "", text_n.cast("bigint"))
         .when(implied_n != "", implied_n.cast("bigint") + F.lit(2)).alias("width"),
    )
    order = Window.partitionBy("layout_name").orderBy("line_pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return fields.select(
        "layout_name",
        F.row_number().over(order).cast("bigint").alias("seq"),
        "name",
        F.coalesce(F.sum("width").over(before), F.lit(0)).cast("bigint").alias("offset"),
        "width",
        "kind",
        F.sum("width").over(Window.partitionBy("layout_name")).cast("bigint").alias("record_width"),
    )


def normalize_names(copybooks: DataFrame) -> DataFrame:
    """Column names of every layout's non-FILLER fields, numbered from 1 in layout order."""
    fields = copybook_fields(copybooks).where(F.upper("name") != "FILLER")
    order = Window.partitionBy("layout_name").orderBy("seq")
    return fields.select(
        "layout_name",
        F.row_number().over(order).cast("bigint").alias("position"),
        F.replace(F.lower("name"), F.lit("-"), F.lit("_")).alias("column_name"),
    )


def layout_of(copybooks: DataFrame, layout_name: str) -> list[LayoutField]:
    """The fields of one layout, for building a scan or export on the driver.

    Raises ``ValueError`` for an unknown layout or an unsupported picture clause.
    """
    rows = (copybook_fields(copybooks.where(F.col("layout_name") == layout_name))
            .orderBy("seq").collect())
    if not rows:
        raise ValueError(f"no layout named {layout_name!r}")
    bad = [r["name"] for r in rows if r["kind"] is None]
    if bad:
        raise ValueError(f"layout {layout_name!r} has unsupported picture clauses in fields {bad}")
    return [LayoutField(r["name"], int(r["offset"]), int(r["width"]), r["kind"]) for r in rows]


def layout_from_text(spark: SparkSession, copybook: str, layout_name: str = "layout") -> list[LayoutField]:
    """The fields of a layout given as copybook text."""
    return layout_of(spark.createDataFrame([(layout_name, copybook)], "layout_name string, copybook string"),
                     layout_name)


def record_width(layout: list[LayoutField]) -> int:
    return sum(f.width for f in layout)
