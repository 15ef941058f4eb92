"""Structured Streaming versions of the feed jobs.

Feeds arrive as Parquet files in a landing folder; each job reads them with
``readStream``, keeps its state in the query's checkpoint folder and writes
every attempt at a micro-batch under ``<out>/batch_id=<n>/attempt=<id>``,
recording it in ``<out>/_commits`` once written. A batch replayed after a
restart writes the same rows under a new attempt, and the ``*_state``
readers keep one committed attempt per batch before they resolve the updates
to the current table, so nothing is counted twice or overwritten.
"""
