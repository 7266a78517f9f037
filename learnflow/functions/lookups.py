"""Column lookups against small in-memory mappings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def map_lookup(mapping: Mapping[str, int] | Mapping[int, int], key: Column) -> Column:
    """Look up ``key`` in a small mapping (e.g. one entry per day), returning a bigint or null."""
    if not mapping:
        return lit(None).cast("bigint")
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return try_element_at(map_col, key).cast("bigint")
