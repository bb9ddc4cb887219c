"""Spark-native market-data analytics.

Exchange WebSocket frames and topic-log records are normalised into common tick
and candle tables, rolled into event-time price and volume bars, and turned into
spike signals and cross-exchange return comparisons. Every operator is a
DataFrame-to-DataFrame transform built from Spark's own functions, so the same
code runs over stored tables and over Structured Streaming input.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
