"""Structured Streaming jobs that keep lake tables up to date.

Late messages must never be dropped, so a watermark could never evict state. These jobs therefore
keep no state on the executors and instead merge each micro-batch idempotently into stored tables.
Duplicates, ordering, batch boundaries and replays after a restart do not affect the result.
"""
