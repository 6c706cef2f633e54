"""Spreadsheet exports of the stored catalogue, numbered 1..N in id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.schemas import STORED_COLUMNS, STORED_SCHEMA
from catalog_etl.session import work_dir
from catalog_etl.sinks.export import export_schema, read_export, tabular_export
from catalog_etl.sources.tables import read_table


def filter_like(df: DataFrame, column: str = "platforms", pattern: str = "%playstation%") -> DataFrame:
    """Rows whose text matches a LIKE pattern, ignoring letter case."""
    return df.where(F.col(column).ilike(pattern))


def export_table(spark: SparkSession, stored: DataFrame, out_path: str) -> DataFrame:
    """Write the rows as a numbered CSV export and return the file read back."""
    tabular_export(stored.select(*STORED_COLUMNS), out_path, order_by="id", row_col="row_no")
    return read_export(spark, out_path, export_schema(STORED_SCHEMA))


def export_catalogue(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole stored catalogue as a numbered spreadsheet export."""
    out_path = out_path or work_dir(spark, "export_catalogue")
    return export_table(spark, read_table(spark, tables_dir, "stored_games"), out_path)


def export_playstation_games(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored games that run on a PlayStation platform, as a numbered spreadsheet export."""
    out_path = out_path or work_dir(spark, "export_playstation_games")
    games = filter_like(read_table(spark, tables_dir, "stored_games"), "platforms", "%playstation%")
    return export_table(spark, games, out_path)


# DuckDB statements stating each export's rows.

EXPORT_CATALOGUE_SQL = """
SELECT row_number() OVER (ORDER BY id) AS row_no, id, slug, name, datereleased, yearreleased, background_image,
       rating, metacritic, playtime, platforms, genres, description
FROM stored_games
"""

EXPORT_PLAYSTATION_GAMES_SQL = """
SELECT row_number() OVER (ORDER BY id) AS row_no, id, slug, name, datereleased, yearreleased, background_image,
       rating, metacritic, playtime, platforms, genres, description
FROM stored_games WHERE platforms ILIKE '%playstation%'
"""
