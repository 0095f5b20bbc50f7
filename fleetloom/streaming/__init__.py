"""Structured Streaming jobs over the telemetry topic and the fuel feed.

Trackers upload trips weeks late and some have clocks that are off by decades, so no stream uses an
event-time watermark: it would drop the late data and be skewed by the bad clocks. Duplicates are detected
in Spark's state store, or against the target table once that state has expired. Totals are stored as
mergeable partial aggregates. Each batch is written to every table exactly once.
"""
