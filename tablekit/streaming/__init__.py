"""Structured Streaming jobs.

Sources are file streams with a checkpoint, so each file is read once and a stopped job
resumes where it left off. Sinks either append through the file sink (exactly once by
its commit log) or go through ``foreachBatch`` writers that name what they write by the
batch id and write each name once, so a batch retried after a failure changes nothing.
"""
