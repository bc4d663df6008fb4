"""Streaming jobs that incrementally maintain a result table, regardless of input order and batch boundaries.

New input supersedes earlier input instead of appending to it, and can arrive arbitrarily late, so a watermark would
drop data. State is stored in date-partitioned tables instead. Each micro-batch touches only the affected dates and is
idempotent, which makes restarts safe.
"""
