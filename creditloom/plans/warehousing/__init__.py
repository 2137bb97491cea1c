"""Warehouse loads, table updates and end-to-end pipeline runs."""
