"""A word index over the stored catalogue, for searching games by name and description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.schemas import DEFAULT_DESCRIPTION, FAILED_DESCRIPTION
from catalog_etl.session import ensure_checkpoint_dir, work_dir
from catalog_etl.sources.tables import read_table

GAME_SEARCH_INDEX_SQL = r"""
WITH found AS (
    SELECT id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+')) AS word, 1 AS in_name, 0 AS in_description
    FROM stored_games
    UNION ALL
    SELECT id, unnest(regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+')), 0, 1
    FROM stored_games
    WHERE description NOT IN ('No description available', 'Failed to retrieve description')
)
SELECT word, id, sum(in_name)::BIGINT AS in_name, sum(in_description)::BIGINT AS in_description,
       count(*) OVER (PARTITION BY word) AS n_games
FROM found GROUP BY word, id
"""


def index_words(text: Column) -> Column:
    """The lower-cased runs of letters, combining marks and decimal digits, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


def game_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes and returns the index: per word and game, its occurrences in the name and in the description.

    `n_games` is the number of games that hold the word. The table is sorted by word, so a search
    reads only the parts that may hold its words; a very common word spreads over several parts.
    """
    out_dir = out_dir or work_dir(spark, "game_search_index")
    ensure_checkpoint_dir(spark)
    stored = read_table(spark, tables_dir, "stored_games")
    described = ~F.col("description").isin(DEFAULT_DESCRIPTION, FAILED_DESCRIPTION)
    names = stored.select("id", F.explode(index_words(F.col("name"))).alias("word"), F.lit(True).alias("of_name"))
    texts = stored.where(described).select(
        "id", F.explode(index_words(F.col("description"))).alias("word"), F.lit(False).alias("of_name")
    )
    entries = (
        names.unionByName(texts)
        .groupBy("word", "id")
        .agg(F.count_if("of_name").alias("in_name"), F.count_if(~F.col("of_name")).alias("in_description"))
        .checkpoint()
    )
    games = entries.groupBy("word").agg(F.count(F.lit(1)).alias("n_games"))
    index = entries.join(games, "word").repartitionByRange("word", "id").sortWithinPartitions("word", "id")
    index.write.parquet(f"{out_dir}/index")
    return spark.read.parquet(f"{out_dir}/index")
