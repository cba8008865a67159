"""Writing the bronze, silver and gold layers.

Day-partitioned layers are written with ``partitionBy('run_date')`` and dynamic
partition overwrite, so rerunning one run date replaces that day's folder and
leaves every other day as it was.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posledger.session import new_work_dir, path_exists


def write_days(df: DataFrame, path: str, fmt: str = "parquet", partition: str = "run_date",
               options: dict[str, str] | None = None, replace_all: bool = False,
               days: Collection[date | None] = ()) -> None:
    """Write a day-partitioned table, replacing only the days present in ``df`` and those of ``days``.

    Stored days of ``days`` for which ``df`` has no rows end up empty. With ``replace_all``
    every day that ``df`` lacks is replaced: nothing of them stays.

    The ``rebalance`` hint hash-partitions rows by the day and lets adaptive
    execution split a day larger than the advisory partition size over several
    tasks (and merge small days), from the sizes it measures while shuffling:
    no day goes to one task, and unlike range partitioning no extra sampling
    pass over the input is needed.
    """
    emptied = _left_empty(df, path, fmt, partition, days)
    (df.hint("rebalance", partition)
       .write.format(fmt)
       .options(**(options or {}))
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .mode("overwrite")
       .partitionBy(partition)
       .save(path))
    _empty_days(df.drop(partition), path, fmt, partition, emptied, options or {})


def _left_empty(df: DataFrame, path: str, fmt: str, partition: str, days: Collection[date | None]) -> set[date | None]:
    """The stored days among ``days`` for which ``df`` has no rows."""
    stored = _stored_days(df.sparkSession, path, fmt, partition) & set(days) if days else set()
    return stored - _days_of(df, partition) if stored else stored


def _empty_days(df: DataFrame, path: str, fmt: str, partition: str, days: Collection[date | None],
                options: dict[str, str]) -> None:
    """Replace the folders of ``days`` by ones without rows, in the columns of ``df``."""
    for day in days:
        folder = "__HIVE_DEFAULT_PARTITION__" if day is None else f"{day:%Y-%m-%d}"
        df.limit(0).write.format(fmt).options(**options).mode("overwrite").save(f"{path}/{partition}={folder}")


def _days_of(df: DataFrame, partition: str) -> set[date | None]:
    """The calendar days of a table."""
    return {r[0] for r in df.select(F.col(partition).cast("date")).distinct().collect()}


def _stored_days(spark: SparkSession, path: str, fmt: str, partition: str) -> set[date | None]:
    if not path_exists(spark, path):
        return set()
    return _days_of(spark.read.schema(f"{partition} DATE").format(fmt).load(path), partition)


# CSV options that keep text padding exactly as it is.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_days(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[str],
                   header: Sequence[str] | None = None, partition: str = "run_date",
                   days: Collection[date | None] = ()) -> None:
    """One headed CSV per run date, records in ``order``; text padding kept.

    Rows are range-partitioned by (day, ``order``), so a large day is written
    by several tasks whose part files, taken in name order, continue each
    other; each part starts with the header line, which CSV readers with
    ``header`` set skip per file. ``header`` renames the columns in the header
    line (an empty name gives an empty cell). Only ``columns`` are written;
    ``order`` may use any column of ``df``. Only the days present and those of ``days`` are
    replaced; days of ``days`` without records end up empty.
    """
    cols = list(columns)
    emptied = _left_empty(df, path, "csv", partition, days)
    keys = [partition, *order]
    out = (df.repartitionByRange(*[F.col(k) for k in keys])
             .sortWithinPartitions(*keys)
             .select(partition, *[F.col(c).alias(h) for c, h in zip(cols, header or cols)]))
    (out
        .write.format("csv").options(**KEEP_SPACES)
        .option("header", "true")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(partition)
        .save(path))
    _empty_days(out.drop(partition), path, "csv", partition, emptied, {**KEEP_SPACES, "header": "true"})


def csv_header_line(names: Sequence[str]) -> str:
    """The header line Spark's CSV writer puts first in each part file (an empty
    name is written as a quoted empty cell). Names are plain identifiers.
    """
    return ",".join(name if name else '""' for name in names)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV replacing everything in ``path``."""
    df.write.format("csv").options(**KEEP_SPACES).option("header", "true").mode("overwrite").save(path)


def gold_database(spark: SparkSession, name: str = "posledger_gold", location: str | None = None) -> str:
    """Create (if needed) the catalog database the gold tables are published to.

    Its folder defaults to a new folder below the session's shared folder, so
    every executor sees it and tables left by an earlier catalog are not in the
    way. An existing database keeps its own location.
    """
    where = location or f"{new_work_dir(spark, 'warehouse')}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")
    return name


def point_tables(spark: SparkSession, database: str, folder: str, names: Sequence[str]) -> None:
    """Let catalog tables show the Parquet folders ``<folder>/<name>``, without touching what they showed before."""
    for name in names:
        full, path = f"`{database}`.`{name}`", f"{folder}/{name}"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            spark.catalog.refreshTable(full)
        else:
            spark.catalog.createTable(f"{database}.{name}", path, "parquet", spark.read.parquet(path).schema)


def publish(tables: dict[str, DataFrame], database: str, fmt: str = "parquet") -> list[str]:
    """Overwrite one catalog table per DataFrame, each replaced whole."""
    names = []
    for name, df in tables.items():
        full = f"`{database}`.`{name}`"
        df.write.format(fmt).mode("overwrite").saveAsTable(full)
        names.append(full)
    return names
