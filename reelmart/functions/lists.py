"""Helpers for the array columns in movie details: nations, genres, directors and actors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def take_first(items: Column | str, count: int) -> Column:
    """Return the first ``count`` elements in order, treating a null array as empty."""
    return F.slice(coalesce_empty(items), 1, count)


def first_element_name(items: Column | str, field: str) -> Column:
    """Return the name in ``field`` of an array's first element, or null if there is none."""
    return F.get(items, 0)[field]


def as_json(items: Column | str) -> Column:
    """Serialize an array as compact JSON, keeping null fields."""
    return F.to_json(items, {"ignoreNullFields": "false"})


def is_list_of_objects(items: Column) -> Column:
    """Check whether a parsed JSON array is non-null and contains only objects."""
    return F.coalesce(F.forall(items, lambda item: item.isNotNull()), F.lit(False))
