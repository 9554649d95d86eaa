"""Structured Streaming versions of the register jobs.

Each job reads a landed table as a file stream, keeps its progress and
state in a checkpoint folder (so a restart neither loses nor repeats
input), and writes through ``foreachBatch`` sinks that are idempotent per
micro-batch id.
"""
