"""Batch jobs that write tables: loads, change feeds, the customer sheet, dashboard tables and report runs.

Each job takes a session, a source and a ``target`` directory, writes stored tables there, and returns rows read back
from them. The target defaults to a new directory under ``spark.checkpoint.dir``. All jobs are safe to rerun.
"""
