"""Structured Streaming jobs.

``queries`` starts the continuous queries over streaming DataFrames (from Kafka
or from archived log files) and returns the running queries; ``jobs`` replays
the logs of a data folder through them to completion and reads the sinks back.
"""
