"""Structured Streaming jobs that keep results current as extract rows, history batches or files arrive.

Every job checkpoints its progress (and state, where it has any) under a
caller-given checkpoint location, so a stopped stream resumes without loss or
double counting.  Sinks written from ``foreachBatch`` are idempotent per batch,
because a batch may be replayed after a failure.
"""
