"""Readers and writers: source tables, stage files, job outputs, models and the warehouse."""
