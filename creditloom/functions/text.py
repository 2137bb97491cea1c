"""Lookup expressions for static mappings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def translate(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is not found."""
    if not mapping:
        return lit(None)
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, key)
