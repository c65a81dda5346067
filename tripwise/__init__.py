"""tripwise: trip-record analytics as composable Spark DataFrame functions.

The library unifies fleet trip feeds, separates implausible ("ghost") trips from
clean ones, audits congestion-surcharge compliance of trips entering a priced
zone, and builds demand, speed, tipping, weather and before/after summaries.

Layout:
  sources/    readers and writers for feeds, lookups, weather, index pages, outputs
  functions/  column expressions shared by every operator (durations, buckets, rules)
  operators/  DataFrame -> DataFrame transformations; lazy, except for bounded
              size checks of small dimension tables before they are broadcast
  plans/      runnable jobs: load inputs, compose operators, write outputs
  streaming/  Structured Streaming versions of the row-level and aggregate jobs
  cli.py      ``python -m tripwise <job> <input folder>``
"""

from tripwise.config import JobConfig

__all__ = ["JobConfig"]
__version__ = "0.1.0"
