"""Field-level column functions for raw and stored records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SEPARATOR = ", "


def has_json_key(body: Column, key: str) -> Column:
    """True when the JSON object text holds `key` at top level (null when not a JSON object)."""
    return F.array_contains(F.json_object_keys(body), F.lit(key))


def get_or_default(body: Column, value: Column, key: str, default: str) -> Column:
    """`value` when the body holds `key` (a JSON null stays null), else the default text."""
    return F.when(has_json_key(body, key), value).otherwise(F.lit(default))


def release_year(released: Column) -> Column:
    """Text before the first '-', all of it if none; null for null or ''."""
    return F.substring_index(F.nullif(released, F.lit("")), "-", 1)


def joined_names(names: Column, sep: str = NAME_SEPARATOR) -> Column:
    """Join non-null names in order, keeping duplicates and ''; '' for a null or empty list."""
    return F.coalesce(F.array_join(names, sep), F.lit(""))


def platform_names(parent_platforms: Column) -> Column:
    """`parent_platforms[].platform.name` joined by ', '."""
    return joined_names(parent_platforms.getField("platform").getField("name"))


def genre_names(genres: Column) -> Column:
    """`genres[].name` joined by ', '."""
    return joined_names(genres.getField("name"))


def name_list(parent: Column, *path: str) -> Column:
    """Non-null names along `path` of each array element, in order; [] for a null array."""
    names = parent
    for step in path:
        names = names.getField(step)
    return F.coalesce(F.filter(names, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def tag_list(joined: Column, sep: str = NAME_SEPARATOR) -> Column:
    """Split joined names, drop '' names, lower-case, and remove repeats (first kept)."""
    names = F.transform(F.split(joined, sep), lambda x: F.lower(x))
    return F.array_distinct(F.filter(names, lambda x: x != F.lit("")))
