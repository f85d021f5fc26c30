"""Runnable jobs. Each public job takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the seven raw sources as ``<name>.parquet``. Jobs that write (the model, side
outputs, profiles) use a fresh folder under the session's checkpoint root.
"""
