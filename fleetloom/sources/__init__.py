"""Data sources: delivered files, the telemetry topic and folders of raw Parquet tables."""
