"""Structured Streaming jobs over the change feeds.

Each job stores its checkpoint and tables under ``out_dir``. By default it processes all available data
and returns its table. When restarted with the same ``out_dir``, it resumes from the checkpoint without
data loss or duplicates. Results do not depend on arrival order, batching or redeliveries.
"""
