"""Structured Streaming jobs.

Each job takes one or more streaming DataFrames and a warehouse, and returns the running query.
Micro-batches are committed atomically, so a job can be stopped and restarted at any time with
exactly-once semantics. Use a separate warehouse directory for each job.
"""
