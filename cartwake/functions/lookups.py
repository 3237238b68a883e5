"""Lookups against small Python collections embedded in the query plan as literals."""

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    crc32,
    from_json,
    get,
    lit,
    try_element_at,
    when,
)

from cartwake.functions.text import ColumnOrName, to_column

# Spark map lookups are linear scans, so larger mappings are hashed into buckets of about this size.
_ENTRIES_PER_MAP = 8


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Return `mapping[key]`, or null if missing. No join is needed, so it also works inside higher-order functions."""
    key = to_column(key)
    num_buckets = len(mapping) // _ENTRIES_PER_MAP
    if num_buckets <= 4:
        return try_element_at(
            collection_literal(dict(mapping), f"map<string,{value_type}>"), key
        )
    buckets: list[dict] = [{} for _ in range(num_buckets)]
    for map_key, value in mapping.items():
        buckets[zlib.crc32(map_key.encode()) % num_buckets][map_key] = value
    bucket_index = (crc32(key.cast("binary")) % num_buckets).cast("int")
    return try_element_at(
        get(
            collection_literal(buckets, f"array<map<string,{value_type}>>"),
            bucket_index,
        ),
        key,
    )


def replace_values(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving other values unchanged."""
    return coalesce(lookup(text, replacements), text)


def search_sorted(text: ColumnOrName, sorted_values: Sequence[str]) -> Column:
    """Count the `sorted_values` that are less than or equal to `text`, using binary search."""
    text, values = to_column(text), collection_literal(
        list(sorted_values), "array<string>"
    )
    steps = collection_literal(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(values, rank + step - 1) <= text, rank + step
        ).otherwise(rank),
    )
