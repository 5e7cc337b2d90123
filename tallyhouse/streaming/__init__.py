"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes a session, a source directory and a ``target`` directory. It processes the files added since its last
run with that target and returns the table. Late data is always accepted, so no job sets a watermark.
"""
