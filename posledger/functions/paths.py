"""Facts carried by file names: run date, store and bank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_in_name(path: Column, prefix: str, suffix: str) -> Column:
    """The ``yyyyMMdd`` run date in a file name ``<prefix><date><suffix>`` as a DATE."""
    pattern = "(?:^|/)" + prefix + r"([0-9]{8})" + suffix.replace(".", r"\.") + "$"
    text = F.regexp_extract(path, pattern, 1)
    return F.when(text != "", F.try_to_date(text, "yyyyMMdd"))


def parent_folder(path: Column) -> Column:
    """The name of the folder holding a file: the store in ``pos/<store>/<file>``."""
    return F.nullif(F.regexp_extract(path, r"([^/]+)/[^/]+$", 1), F.lit(""))


def bank_in_name(path: Column) -> Column:
    """The bank in a bank extract name ``BANK_<bank>_<yyyyMMdd>.DAT``."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)BANK_(.*)_[0-9]{8}\.DAT$", 1), F.lit(""))
