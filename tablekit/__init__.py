"""tablekit: measurement statistics, record management, recommendations and device
messaging as Spark DataFrame jobs.

Operators are plain functions from DataFrames to DataFrames (``tablekit.operators``),
column expressions live in ``tablekit.functions``, readers and writers in
``tablekit.sources``, end-to-end jobs that read named tables in ``tablekit.plans`` and
Structured Streaming jobs in ``tablekit.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
