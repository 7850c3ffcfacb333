"""adtally: ad event log analytics on Spark.

Decode JSON ad events from a message log, archive them as day-partitioned Parquet, keep live daily
counters per ad, event code and day, and report exact daily new and active devices per app and
overall, publishing through replay-safe keyed merges.
"""

__version__ = "0.1.0"
