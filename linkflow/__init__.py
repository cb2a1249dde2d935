"""linkflow: vehicle telemetry analytics on Spark.

Recorded simulator trajectories are published as JSON position messages,
decoded by batch or streaming jobs, aggregated into per-(time, link)
statistics and queried by time range.  Every operator is a DataFrame
transformation built from Spark's own expressions, so batch and streaming
jobs share the same logic.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
