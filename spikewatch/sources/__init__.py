"""Readers and writers at the edges: stored tables, topic logs and topics."""

from spikewatch.sources.tables import read_table, read_topic_log, read_frames, read_subscriptions
from spikewatch.sources.topic import (
    read_topic_stream, read_log_stream, read_frame_stream, write_topic, write_topic_stream,
)

__all__ = [
    "read_table", "read_topic_log", "read_frames", "read_subscriptions",
    "read_topic_stream", "read_log_stream", "read_frame_stream", "write_topic", "write_topic_stream",
]
