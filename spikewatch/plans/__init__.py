"""Batch jobs: each reads the tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one parquet table per
name (``ticker_log``, ``candle_log``, ``raw_frames``, ``subscriptions``).
"""
