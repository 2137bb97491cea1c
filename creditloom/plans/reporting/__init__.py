"""Loan portfolio reports.

Each report takes a ``location``: either a loaded warehouse or a directory of source tables to read
as a warehouse.
"""
