"""Structured Streaming ingestion of feed deliveries from a landing folder, with
replay-safe ``foreachBatch`` handlers for the settled table, store totals and
hourly sales."""
