"""Structured Streaming jobs over arriving order, alert and raw-line files.

Every job keeps its state in the checkpoint folder it is given, so a stopped job
resumes after the last committed micro-batch without losing or repeating rows.  Keyed
results are published through ``KeyedUpdateLog``: each micro-batch writes the keys it
changed to its own epoch folder, and the current result is the latest row per key.
"""
