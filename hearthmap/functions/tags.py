"""Tag sets: named categories of point of interest (POI), each defined by rules on a POI's tags.

A tag set maps a tag key to ``True`` (any value), a single value or a list of values. A POI belongs to the set if any
rule matches, for example ``{"amenity": ["cafe", "pub"], "shop": True}``. Tag sets may also be a DataFrame of any
size, with one rule per row: ``tagset``, ``tag_key`` and ``tag_value``, where a null value is a wildcard.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_contains_key,
    try_element_at,
    when,
)

TagSet = Mapping[str, bool | str | Sequence[str]]
TagSets = Mapping[str, TagSet] | DataFrame


def matches_tag_set(tags: Column, tag_set: TagSet) -> Column:
    """Check whether a map of tags matches any rule in the tag set. The result is never null."""
    conditions = []
    for key, allowed in tag_set.items():
        if isinstance(allowed, bool):
            conditions.append(map_contains_key(tags, key) & allowed)
        else:
            conditions.append(
                try_element_at(tags, lit(key)).isin(
                    [allowed] if isinstance(allowed, str) else list(allowed)
                )
            )
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def matching_tag_set_names(tags: Column, tag_sets: Mapping[str, TagSet]) -> Column:
    """Return an array of the names of the tag sets that match a map of tags."""
    empty = array().cast("array<string>")
    names = [
        when(matches_tag_set(tags, tag_set), lit([name])).otherwise(empty)
        for name, tag_set in tag_sets.items()
    ]
    return concat(empty, *names)


def select_tag_sets(tag_sets: TagSets, *names: str) -> TagSets:
    """Filter the tag sets to the given names. A name without rules is treated as a set that matches nothing."""
    if isinstance(tag_sets, DataFrame):
        return tag_sets.filter(col("tagset").isin(list(names)))
    return {name: tag_sets.get(name, {}) for name in names}
