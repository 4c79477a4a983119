"""Structured Streaming jobs over files landing in watched folders.

Every job writes to a sink with its progress saved in a checkpoint folder, so
it can stop after any micro-batch and resume where it left off.  Jobs run
with the ``availableNow`` trigger (drain what has landed, then stop) or any
trigger the caller picks through ``start_*`` functions.
"""
