"""Structured Streaming versions of the load, extract, build and check jobs.

Every stream runs with a checkpoint, so a stopped stream restarts where it left
off, and every micro-batch is applied idempotently: a batch that Spark replays after
a failure leaves the same end state as one that ran once.
"""
