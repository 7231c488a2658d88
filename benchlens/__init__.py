"""Spark-native analytics for LLM inference benchmarks.

The package turns benchmark inputs into tables: parameter sweeps become a
request workload, recorded token streams and node telemetry become one result
row per request, result files left by many runs are combined despite header
drift, and reports compute slowdown, latency, node scaling and memory figures.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
native Spark expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
