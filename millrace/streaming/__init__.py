"""Structured Streaming versions of the incremental jobs.

Sources are folders where line-table files (``file, offset, line``) land.
Aggregations keep their running state in Spark's state store under the
query's checkpoint location, so a restarted query resumes without counting
a file twice or skipping one. No watermark is set: a late row always
counts in its own hour or day. Sinks are idempotent per micro-batch, so a
batch replayed after a failure leaves the same result.
"""
