"""Structured Streaming jobs over the source feeds.

Each job has a class that accepts any streaming DataFrame and can run continuously, and a function
that processes the source files added since its last run with the same output folder.
"""
