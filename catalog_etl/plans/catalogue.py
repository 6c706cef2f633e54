"""Reports over the stored catalogue: per year, platform and genre summaries, top lists, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_etl.functions.fields import release_year, tag_list
from catalog_etl.functions.text import WHITESPACE_RUN
from catalog_etl.schemas import DEFAULT_DESCRIPTION, FAILED_DESCRIPTION
from catalog_etl.sources.tables import read_table


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_games")


def games_per_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, mean rating and mean critic score per release year (null year is its own group)."""
    return (
        _stored(spark, tables_dir)
        .groupBy("yearreleased")
        .agg(
            F.count(F.lit(1)).alias("n_games"),
            F.avg("rating").alias("avg_rating"),
            F.avg(F.col("metacritic").cast("double")).alias("avg_metacritic"),
            F.count("metacritic").alias("n_metacritic"),
        )
    )


def _per_tag(spark: SparkSession, tables_dir: str, source: str, tag: str, value: str, out: str) -> DataFrame:
    games = _stored(spark, tables_dir).select(F.explode(tag_list(F.col(source))).alias(tag), value)
    return games.groupBy(tag).agg(F.count(F.lit(1)).alias("n_games"), F.avg(value).alias(out))


def games_per_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games per lower-cased platform name, with their mean rating."""
    return _per_tag(spark, tables_dir, "platforms", "platform", "rating", "avg_rating")


def games_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored games per lower-cased genre name, with their mean playtime."""
    return _per_tag(spark, tables_dir, "genres", "genre", "playtime", "avg_playtime")


def genre_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per (genre, platform) pair held together by a game.

    Each game contributes its own genre-by-platform product (a handful of tags), so the work
    is linear in the number of games.
    """
    games = _stored(spark, tables_dir).select(
        F.explode(tag_list(F.col("genres"))).alias("genre"), tag_list(F.col("platforms")).alias("_platforms")
    )
    pairs = games.select("genre", F.explode("_platforms").alias("platform"))
    return pairs.groupBy("genre", "platform").agg(F.count(F.lit(1)).alias("n_games"))


def rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, zero count, mean, minimum and maximum rating per genre over rated games."""
    rated = _stored(spark, tables_dir).where(F.col("rating").isNotNull())
    games = rated.select(F.explode(tag_list(F.col("genres"))).alias("genre"), "rating")
    return games.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count(F.when(F.col("rating") == 0, F.lit(1))).alias("n_zero"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def _top_ten(df: DataFrame, group: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("metacritic").desc(), F.col("id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)


def top_metacritic_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest critic scores per four-digit release year (ties by id)."""
    games = _stored(spark, tables_dir).where(
        F.col("metacritic").isNotNull()
        & (F.length("yearreleased") == 4)
        & F.col("yearreleased").rlike("^[0-9]{4}$")
    )
    return _top_ten(games.select("yearreleased", "id", "name", "metacritic"), "yearreleased").select(
        "yearreleased", F.col("rank").cast("int"), "id", "name", "metacritic"
    )


def top_metacritic_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest critic scores per genre (ties by id)."""
    games = (
        _stored(spark, tables_dir)
        .where(F.col("metacritic").isNotNull())
        .select(F.explode(tag_list(F.col("genres"))).alias("genre"), "id", "metacritic")
    )
    return _top_ten(games, "genre").select("genre", F.col("rank").cast("int"), "id", "metacritic")


def stored_games_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (id, rule) a stored row breaks."""
    g = _stored(spark, tables_dir)
    edge_space = f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$"
    rules = [
        ("year_mismatch", ~F.col("yearreleased").eqNullSafe(release_year(F.col("datereleased")))),
        (
            "bad_date",
            F.col("datereleased").isNotNull()
            & ~((F.length("datereleased") == 10) & F.col("datereleased").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
        ),
        ("rating_range", F.col("rating").isNull() | (F.col("rating") < 0) | (F.col("rating") > 5)),
        ("untrimmed_name", F.coalesce(F.col("name").rlike(edge_space), F.lit(False))),
        (
            "no_description",
            F.col("description").isNull()
            | F.col("description").isin("", DEFAULT_DESCRIPTION, FAILED_DESCRIPTION),
        ),
        ("no_platforms", F.coalesce(F.col("platforms") == "", F.lit(False))),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return g.select("id", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


# DuckDB statements over the same tables (views named after them) that state each report's result.

GAMES_PER_RELEASE_YEAR_SQL = """
SELECT yearreleased, count(*) AS n_games, avg(rating) AS avg_rating,
       avg(CAST(metacritic AS DOUBLE)) AS avg_metacritic, count(metacritic) AS n_metacritic
FROM stored_games GROUP BY yearreleased
"""

GAMES_PER_PLATFORM_SQL = """
WITH tags AS (
  SELECT DISTINCT id, lower(tag) AS platform, rating
  FROM stored_games, unnest(string_split(platforms, ', ')) AS u(tag) WHERE tag <> '')
SELECT platform, count(*) AS n_games, avg(rating) AS avg_rating FROM tags GROUP BY platform
"""

GAMES_PER_GENRE_SQL = """
WITH tags AS (
  SELECT DISTINCT id, lower(tag) AS genre, playtime
  FROM stored_games, unnest(string_split(genres, ', ')) AS u(tag) WHERE tag <> '')
SELECT genre, count(*) AS n_games, avg(playtime) AS avg_playtime FROM tags GROUP BY genre
"""

GENRE_PLATFORM_COUNTS_SQL = """
WITH g AS (SELECT DISTINCT id, lower(tag) AS genre FROM stored_games, unnest(string_split(genres, ', ')) AS u(tag) WHERE tag <> ''),
     p AS (SELECT DISTINCT id, lower(tag) AS platform FROM stored_games, unnest(string_split(platforms, ', ')) AS u(tag) WHERE tag <> '')
SELECT genre, platform, count(*) AS n_games FROM g JOIN p USING (id) GROUP BY genre, platform
"""

RATING_BY_GENRE_SQL = """
WITH g AS (
  SELECT DISTINCT id, lower(tag) AS genre, rating
  FROM stored_games, unnest(string_split(genres, ', ')) AS u(tag) WHERE tag <> '' AND rating IS NOT NULL)
SELECT genre, count(*) AS n_rated, count(*) FILTER (WHERE rating = 0) AS n_zero,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM g GROUP BY genre
"""

TOP_METACRITIC_PER_YEAR_SQL = """
SELECT yearreleased, CAST(rank AS INTEGER) AS rank, id, name, metacritic FROM (
  SELECT yearreleased, id, name, metacritic,
         row_number() OVER (PARTITION BY yearreleased ORDER BY metacritic DESC, id) AS rank
  FROM stored_games
  WHERE metacritic IS NOT NULL AND regexp_full_match(yearreleased, '[0-9]{4}'))
WHERE rank <= 10
"""

TOP_METACRITIC_PER_GENRE_SQL = """
WITH g AS (
  SELECT DISTINCT id, lower(tag) AS genre, metacritic
  FROM stored_games, unnest(string_split(genres, ', ')) AS u(tag) WHERE tag <> '' AND metacritic IS NOT NULL)
SELECT genre, CAST(rank AS INTEGER) AS rank, id, metacritic FROM (
  SELECT genre, id, metacritic, row_number() OVER (PARTITION BY genre ORDER BY metacritic DESC, id) AS rank FROM g)
WHERE rank <= 10
"""

STORED_GAMES_ANOMALIES_SQL = r"""
WITH w AS (SELECT '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS ws),
checks AS (
  SELECT id,
    yearreleased IS DISTINCT FROM (CASE WHEN datereleased IS NULL OR datereleased = '' THEN NULL
                                        ELSE split_part(datereleased, '-', 1) END) AS year_mismatch,
    datereleased IS NOT NULL AND NOT regexp_full_match(datereleased, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS bad_date,
    rating IS NULL OR rating < 0 OR rating > 5 AS rating_range,
    coalesce(regexp_matches(name, '^' || ws) OR regexp_matches(name, ws || '$'), false) AS untrimmed_name,
    description IS NULL OR description IN ('', 'No description available', 'Failed to retrieve description') AS no_description,
    coalesce(platforms = '', false) AS no_platforms
  FROM stored_games, w)
SELECT id, rule FROM checks UNPIVOT (broken FOR rule IN (year_mismatch, bad_date, rating_range, untrimmed_name, no_description, no_platforms))
WHERE broken
"""
