"""posledger: settlement and sales analytics for retail point-of-sale feeds on Spark.

Stores deliver one fixed-width text file per store and day. posledger reads those
records as typed DataFrames, settles every transaction (bank and customer charges),
writes fixed-width extracts for the lake, customers and partner banks, refines the
lake records through bronze, silver and gold tables, and answers the reporting
questions a settlement team asks of them. Everything is expressed with the Spark
DataFrame API so that Catalyst plans it and the cluster runs it.

Subpackages:

* ``functions`` -- column expressions: whitespace stripping, money encodings,
  the settlement's floating-point rounding, timestamps and file-name parsing.
* ``sources`` -- readers: raw line tables, the POS feed, copybook layouts,
  fixed-width scans driven by a layout, CSV layers.
* ``sinks`` -- writers: fixed-width extracts, CSV layers, catalog tables.
* ``operators`` -- DataFrame-to-DataFrame steps: charges, routing, cleaning,
  flags, summaries, ordinals, reconciliation.
* ``plans`` -- jobs and reports over the raw tables, each taking
  ``(spark, tables_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming ingestion of feed deliveries.
"""

__version__ = "0.1.0"
