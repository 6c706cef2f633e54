"""Column functions: JSON field access, release years, joined names and description cleaning."""

from catalog_etl.functions.fields import (
    genre_names,
    get_or_default,
    joined_names,
    platform_names,
    release_year,
    tag_list,
)
from catalog_etl.functions.text import (
    clean_description,
    collapse_whitespace,
    drop_replacement_chars,
    html_to_text,
)

__all__ = [
    "clean_description",
    "collapse_whitespace",
    "drop_replacement_chars",
    "genre_names",
    "get_or_default",
    "html_to_text",
    "joined_names",
    "platform_names",
    "release_year",
    "tag_list",
]
