"""Structured Streaming jobs.

Each job processes the data that has arrived since its last run in the same ``out_dir``, updates
its table and stops. If ``spark.tripclock.triggerInterval`` is set, it keeps running instead. The
jobs do not use watermarks, because trips can arrive weeks late and must still be included.
"""
