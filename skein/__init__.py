"""skein: message-stream processing and tracing on Spark.

Topic logs with Kafka's row layout, sensor routing and merging, keyed relays,
trace context carried in record headers, span batches and trace assembly, all
expressed as DataFrame and Structured Streaming operations so that one operator
serves a batch table and a live stream alike.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
