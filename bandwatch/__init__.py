"""Threshold monitoring of sensor telemetry on Spark.

Decodes keyed JSON readings from a record log, averages them over sliding event-time windows
with a watermark for late data, matches each window against an editable table of rule bands
and routes the resulting alerts as JSON to a combined and per-metric destinations. The same
DataFrame operators serve batch backfills and Structured Streaming jobs.
"""
