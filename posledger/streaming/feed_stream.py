"""Structured Streaming ingestion of feed deliveries.

The landing system drops each delivery's lines (file_path, delivery_id,
arrived_at, line_no, record) as Parquet files into a landing folder, oldest
first. The streams here read that folder with ``readStream``, take the files
oldest first (``maxFilesPerTrigger`` bounds a micro-batch) and process each
micro-batch with ``foreachBatch``:

* :func:`start_settled_ingest` merges deliveries into the settled-transactions
  table (a newer delivery of a file replaces it, an older one never does) and
  quarantines invalid lines as they arrive;
* :func:`start_store_totals` keeps per-store, per-run-date totals, a
  redelivered file replacing its earlier contribution;
* :func:`start_hourly_sales` counts hourly sales by event time, each line once
  from its earliest delivery, dropping lines more than three days behind the
  latest event seen in earlier deliveries.

Progress lives in the query's checkpoint. Every batch writes its outputs and
its state into its own ``batch_id`` partition with dynamic partition
overwrite, and reads state only from earlier batches, so a batch replayed
after a failure or restart rewrites exactly what it wrote before: nothing is
lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posledger.functions.paths import date_in_name, parent_folder
from posledger.session import path_exists, shared_dir
from posledger.sinks.settled_table import merge_deliveries, newest_per_file, settled_rows
from posledger.sources.feed import LINE_COLUMNS, reject_reason, timestamp_of, field
from posledger.functions.money import parse_explicit_decimal

FEED_LINE_SCHEMA = "file_path STRING, delivery_id BIGINT, arrived_at TIMESTAMP_NTZ, line_no BIGINT, record STRING"
LATE_LIMIT = timedelta(days=3)


def run_stream(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
               handler: Callable[[DataFrame, int], None], max_files_per_trigger: int = 1,
               name: str | None = None) -> None:
    """Process everything in the landing folder now, in micro-batches, then stop.

    ``trigger(availableNow=True)`` makes the stream a restartable batch job:
    each run picks up after the last batch its checkpoint committed.
    """
    shared_dir(spark)
    stream = (spark.readStream.schema(FEED_LINE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
       .write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
       .partitionBy("batch_id").parquet(path))


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path).where(F.col("batch_id") < batch_id)


# --- settled-transactions table ----------------------------------------------

def start_settled_ingest(spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Merge arriving deliveries into the settled table; quarantine invalid lines."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*LINE_COLUMNS, "arrived_at").distinct()
        rejects = (lines.withColumn("reason", reject_reason(F.col("record")))
                   .where(F.col("reason").isNotNull())
                   .select("file_path", "delivery_id", "line_no", "reason", "record"))
        _write_batch(rejects, quarantine_path, batch_id)
        merge_deliveries(spark, table_path, lines)

    run_stream(spark, landing_dir, checkpoint_dir, handle, max_files_per_trigger)


# --- per-store, per-run-date totals --------------------------------------------

TOTALS_SCHEMA = ("store_id STRING, file_path STRING, delivery_id BIGINT, arrived_at TIMESTAMP_NTZ, txns BIGINT, "
                 "total_amount DECIMAL(19,2), total_bank_payable DECIMAL(19,2), "
                 "total_customer_payable DECIMAL(19,2), run_date DATE")


def start_store_totals(spark: SparkSession, landing_dir: str, totals_path: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> None:
    """Keep one totals row per feed file; a newer delivery replaces the file's row."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = newest_per_file(batch).alias("i")
        stored = (spark.read.schema(TOTALS_SCHEMA).parquet(totals_path) if path_exists(spark, totals_path)
                  else spark.createDataFrame([], TOTALS_SCHEMA))
        current = stored.select("file_path", "delivery_id", "arrived_at").alias("s")
        winners = (incoming.join(current, F.col("i.file_path") == F.col("s.file_path"), "left")
                   .where(F.col("s.delivery_id").isNull()
                          | (F.struct("i.arrived_at", "i.delivery_id") > F.struct("s.arrived_at", "s.delivery_id")))
                   .select(F.col("i.file_path").alias("file_path"), F.col("i.delivery_id").alias("delivery_id"),
                           F.col("i.arrived_at").alias("arrived_at"))).checkpoint(eager=True)
        if winners.limit(1).count() == 0:
            return
        rows = settled_rows(batch.join(winners.select("delivery_id"), "delivery_id", "left_semi"))
        fresh = rows.groupBy("file_path", "delivery_id").agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum("amount_paid").cast("decimal(19,2)").alias("total_amount"),
            F.sum("bank_payable").cast("decimal(19,2)").alias("total_bank_payable"),
            F.sum("customer_payable").cast("decimal(19,2)").alias("total_customer_payable"))
        fresh = winners.join(fresh, ["file_path", "delivery_id"], "left").select(
            parent_folder(F.col("file_path")).alias("store_id"), "file_path", "delivery_id", "arrived_at",
            F.coalesce("txns", F.lit(0)).cast("bigint").alias("txns"),
            F.coalesce("total_amount", F.lit(0)).cast("decimal(19,2)").alias("total_amount"),
            F.coalesce("total_bank_payable", F.lit(0)).cast("decimal(19,2)").alias("total_bank_payable"),
            F.coalesce("total_customer_payable", F.lit(0)).cast("decimal(19,2)").alias("total_customer_payable"),
            date_in_name(F.col("file_path"), "POS_TXN_", ".DAT").alias("run_date"))
        days = fresh.select("run_date").distinct()
        kept = (stored.join(days, stored.run_date.eqNullSafe(days.run_date), "left_semi")
                .join(winners.select("file_path"), "file_path", "left_anti"))
        cols = [c.split(" ")[0] for c in TOTALS_SCHEMA.split(", ")]
        staged = kept.select(*cols).unionByName(fresh.select(*cols)).checkpoint(eager=True)
        (staged.repartition("run_date").write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy("run_date").parquet(totals_path))

    run_stream(spark, landing_dir, checkpoint_dir, handle, max_files_per_trigger)


def store_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Per store and run date with any transaction: transactions and the three sums."""
    t = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).where(F.col("txns") > 0)
    return t.groupBy("store_id", "run_date").agg(
        F.sum("txns").cast("bigint").alias("txns"),
        F.sum("total_amount").cast("decimal(19,2)").alias("total_amount"),
        F.sum("total_bank_payable").cast("decimal(19,2)").alias("total_bank_payable"),
        F.sum("total_customer_payable").cast("decimal(19,2)").alias("total_customer_payable"))


# --- hourly sales by event time ------------------------------------------------

SEEN_SCHEMA = "file_path STRING, line_no BIGINT"
ARRIVAL_SCHEMA = "arrived_at TIMESTAMP_NTZ, max_ts TIMESTAMP_NTZ"
DELTA_SCHEMA = "store_id STRING, window_start TIMESTAMP_NTZ, txns BIGINT, total_amount DECIMAL(19,2)"
DROPPED_SCHEMA = "dropped BIGINT"


def _earlier_seen(spark: SparkSession, path: str, batch_id: int, days: list) -> DataFrame:
    """Lines counted by earlier batches whose files are named for one of ``days``.

    The batch partition prunes whole folders; the run-date filter reaches the
    Parquet reader, whose row-group statistics skip the other dates.
    """
    schema = f"{SEEN_SCHEMA}, run_date DATE, batch_id BIGINT"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    known = [d for d in days if d is not None]
    seen = spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    day_filter = F.col("run_date").isin(known)
    if len(known) < len(days):
        day_filter = day_filter | F.col("run_date").isNull()
    return seen.where(day_filter)


def arrival_marks(arrivals: DataFrame, prior) -> DataFrame:
    """For each arrival time, M: the greatest ``max_ts`` of strictly earlier
    arrivals in this batch, or ``prior`` (the latest of earlier batches).

    ``arrivals`` has one row per ``arrived_at``. The running maximum is taken
    within each arrival day and combined with the maximum of all earlier days
    (a table of one row per calendar day), so no step orders every arrival of a
    batch in one task.
    """
    day = F.to_date("arrived_at")
    dated = arrivals.withColumn("arrival_day", day)
    within = dated.withColumn("within_day", F.max("max_ts").over(
        Window.partitionBy("arrival_day").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)))
    days = dated.groupBy("arrival_day").agg(F.max("max_ts").alias("day_max"))
    before_day = days.select("arrival_day", F.max("day_max").over(
        Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_days"))
    return within.join(before_day, "arrival_day").select(
        "arrived_at", F.greatest("within_day", "earlier_days", prior).alias("m"))


def hour_start(ts):
    """The start of the hour a wall-clock timestamp falls in (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def start_hourly_sales(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1, late_limit: timedelta = LATE_LIMIT) -> None:
    """Hourly transactions and amount per store, by event time.

    A line counts once, from its earliest delivery, if valid. Its lateness is
    judged against M, the latest event time among counted lines of deliveries
    that arrived strictly earlier: a line whose hour window ends before
    M - ``late_limit`` is dropped (and counted as dropped). M is kept as the
    maximum event time per arrival time, so micro-batch boundaries do not
    change it.
    """
    seen_path, arrival_path = f"{state_dir}/seen", f"{state_dir}/arrivals"
    delta_path, dropped_path = f"{state_dir}/deltas", f"{state_dir}/dropped"

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_date = date_in_name(F.col("file_path"), "POS_TXN_", ".DAT")
        lines = batch.select(*LINE_COLUMNS, "arrived_at").distinct().withColumn("run_date", run_date)
        order = Window.partitionBy("file_path", "line_no").orderBy("arrived_at", "delivery_id")
        earliest = lines.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")
        # Lines already counted, read only for the run dates this batch's files are named for.
        days = [r["run_date"] for r in batch.select(run_date.alias("run_date")).distinct().collect()]
        seen = _earlier_seen(spark, seen_path, batch_id, days)
        first = earliest.join(seen, ["run_date", "file_path", "line_no"], "left_anti").checkpoint(eager=True)
        # Sorted by run date, so row-group statistics let later batches skip other dates.
        _write_batch(first.select("file_path", "line_no", "run_date").sortWithinPartitions("run_date"),
                     seen_path, batch_id)

        record = F.col("record")
        valid = first.where(reject_reason(record).isNull()).select(
            "arrived_at", parent_folder(F.col("file_path")).alias("store_id"),
            timestamp_of(record).alias("ts"),
            parse_explicit_decimal(field(record, "amount_paid")).alias("amount_paid"))
        arrivals = valid.groupBy("arrived_at").agg(F.max("ts").alias("max_ts"))
        # Earlier batches count by their arrival times as well: one value for all that arrived
        # before this batch did, and one row per arrival time since.
        first_arrival = F.lit(arrivals.agg(F.min("arrived_at")).first()[0]).cast("timestamp_ntz")
        earlier = _earlier(spark, arrival_path, ARRIVAL_SCHEMA, batch_id)
        prior = F.lit(earlier.where(F.col("arrived_at") < first_arrival).agg(F.max("max_ts")).first()[0]).cast("timestamp_ntz")
        since = earlier.where(F.col("arrived_at") >= first_arrival).select("arrived_at", "max_ts").union(arrivals)
        marks = arrival_marks(since.groupBy("arrived_at").agg(F.max("max_ts").alias("max_ts")), prior)
        window_start = hour_start(F.col("ts"))
        judged = valid.join(marks, "arrived_at").withColumn("window_start", window_start).withColumn(
            "late", F.coalesce(
                (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                < (F.col("m") - F.lit(late_limit)), F.lit(False))).checkpoint(eager=True)
        _write_batch(arrivals, arrival_path, batch_id)
        _write_batch(judged.agg(F.count_if("late").alias("dropped")), dropped_path, batch_id)
        deltas = judged.where(~F.col("late")).groupBy("store_id", "window_start").agg(
            F.count(F.lit(1)).alias("txns"), F.sum("amount_paid").cast("decimal(19,2)").alias("total_amount"))
        _write_batch(deltas, delta_path, batch_id)

    run_stream(spark, landing_dir, checkpoint_dir, handle, max_files_per_trigger)


def hourly_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hourly sales so far: the batches' counts added up."""
    d = spark.read.schema(f"{DELTA_SCHEMA}, batch_id BIGINT").parquet(f"{state_dir}/deltas")
    return d.groupBy("store_id", "window_start").agg(
        F.sum("txns").cast("bigint").alias("txns"), F.sum("total_amount").cast("decimal(19,2)").alias("total_amount"))


def dropped_late(spark: SparkSession, state_dir: str) -> DataFrame:
    """How many lines were dropped as too late, in all batches so far."""
    d = spark.read.schema(f"{DROPPED_SCHEMA}, batch_id BIGINT").parquet(f"{state_dir}/dropped")
    return d.agg(F.coalesce(F.sum("dropped"), F.lit(0)).cast("bigint").alias("dropped"))
