"""DataFrame -> DataFrame operators over prepared events.

Every operator is lazy.  Per-case work is keyed by ``(log_id, case_id)`` and
per-log work by ``log_id``; grouped aggregates rely on Spark's map-side partial
aggregation, so a hot case or log never has to fit in one task except where
the result itself is one row per case.
"""
