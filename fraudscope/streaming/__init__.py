"""Structured Streaming versions of the ingest, merge, scoring and alerting jobs.

Every stream reads files with a declared schema, keeps its progress in a
checkpoint folder (so a stop and restart loses and repeats nothing) and
writes through an exactly-once file sink or an idempotent ``foreachBatch``
step. The ``run_*`` helpers start a query and, with ``until_done``, drain
the input available now and stop, which is how scheduled jobs and tests run
them.
"""
