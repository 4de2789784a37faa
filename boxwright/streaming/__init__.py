"""Structured Streaming counterparts of the batch jobs.

Each function takes streaming DataFrames and an output folder, and returns a ``StreamJob``. Checkpoints are stored in
that folder, so recreating the same job resumes it. Results are independent of micro-batch boundaries.
"""
