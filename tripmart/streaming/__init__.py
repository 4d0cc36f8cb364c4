"""Streaming jobs that update tables from new Parquet files without waiting for the hourly refresh.

Each job processes the available data and stops, or keeps running, depending on its
``Pace``, and returns its table. Restarted with the same warehouse, it resumes from its
checkpoint. There are no watermarks: late data is never dropped, so history is kept in the
warehouse rather than in the state store.
"""
