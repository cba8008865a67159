"""Jobs and reports over a folder of raw tables.

Each public function takes ``(spark, tables_dir)``, reads the raw tables it
needs from ``<tables_dir>/<name>.parquet`` and returns a DataFrame. Jobs that
write files (extracts, bronze, silver, gold) write below the session's shared
folder (``spark.checkpoint.dir``) unless given an output folder, and return
what they wrote, read back.
"""
