"""Flattening raw records into the stored table's twelve columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_etl.functions.fields import genre_names, platform_names, release_year
from catalog_etl.functions.text import clean_description


def flatten_records(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Map each raw record to one stored-table row, keeping the `carry` columns in front.

    `released` becomes `datereleased`, the year is the text before its first '-', platform and
    genre names are joined by ', ', and the HTML description is reduced to plain text.
    """
    return raw.select(
        *carry,
        F.col("id"),
        F.col("slug"),
        F.col("name"),
        F.col("released").alias("datereleased"),
        release_year(F.col("released")).alias("yearreleased"),
        F.col("background_image"),
        F.col("rating"),
        F.col("metacritic"),
        F.col("playtime"),
        platform_names(F.col("parent_platforms")).alias("platforms"),
        genre_names(F.col("genres")).alias("genres"),
        clean_description(F.col("description")).alias("description"),
    )
