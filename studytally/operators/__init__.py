"""Report operators: functions from DataFrames to DataFrames.

Operators stay lazy and compose with ``DataFrame.transform``.  Those that
group take ``keys``: ``("user_id",)`` gives one answer per learner, ``()``
treats all rows as one log.
"""
