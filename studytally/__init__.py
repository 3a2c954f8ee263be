"""Spark-native analytics for study-time logs.

A log is a table of timed entries (when an activity finished, what it was, how
many minutes it took, a tag and a comment).  The package turns such logs into
the reports a learner's dashboard shows -- totals, daily averages, gap-filled
trends, buckets, running totals, hierarchies, hour profiles and calendars --
for every learner at once, as lazy Spark DataFrames.

Sub-packages:

* ``functions``  -- column expressions (time parts, duration labels).
* ``sources``    -- reading and writing logs, CSV uploads and form posts.
* ``operators``  -- DataFrame -> DataFrame report operators.
* ``plans``      -- whole jobs over a folder of tables, one per report.
* ``streaming``  -- Structured Streaming jobs that keep reports current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
