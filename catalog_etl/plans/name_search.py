"""Searches for any part of a game's name, answered from an index of short character runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.functions.text import WHITESPACE_RUN
from catalog_etl.plans.harvest import persist
from catalog_etl.session import work_dir
from catalog_etl.sinks.buckets import BucketedTable
from catalog_etl.sources.tables import read_table

RUN = 3
_ID = T.StructField("id", T.LongType())


def _runs(text: Column, shortest: int = RUN) -> Column:
    """Up to three characters from each place of the text on, as far as at least `shortest` are left."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{shortest},{RUN}}}))."), F.lit(1))


class NameIndex:
    """Two tables under one folder: the games that hold each run of one to three characters, and the names by id.

    Both lie in buckets, so a few searches read a few files.
    """

    def __init__(self, spark: SparkSession, path: str):
        text = lambda name: T.StructField(name, T.StringType())
        self.spark = spark
        # A common run belongs to most games, so several tasks write it.
        self.runs = BucketedTable(spark, f"{path}/runs", T.StructType([text("run"), _ID]), key="run", spread=("id",))
        self.names = BucketedTable(spark, f"{path}/names", T.StructType([_ID, text("name")]))

    def write(self, games: DataFrame) -> None:
        """Indexes the lower-cased names of games (id, name); games without a name are left out."""
        names = games.where("name IS NOT NULL").select("id", F.lower("name").alias("name"))
        starts = F.transform(_runs(F.col("name"), 1), lambda run: F.array(F.left(run, F.lit(1)), F.left(run, F.lit(2)), run))
        runs = names.select(F.explode(F.array_distinct(F.flatten(starts))).alias("run"), "id")
        self.names.overwrite(names)
        self.runs.overwrite(runs)

    def find(self, searches: DataFrame) -> DataFrame:
        """(search, id, position) for each text in `search` and each game whose lower-cased name contains it.

        A text of up to three characters is a run itself. Of a longer one, only the run that the fewest
        games hold is looked up, and the names of those games are then compared.
        """
        searches = searches.where("search <> ''").distinct()
        own = F.when(F.length("search") <= RUN, F.array("search")).otherwise(F.array_distinct(_runs(F.col("search"))))
        wanted = persist(searches.select("search", F.explode(own).alias("run")), work_dir(self.spark, "name_searches"))
        runs = self.runs.rows(self.runs.buckets_of(wanted))
        sizes = runs.join(wanted.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count(F.lit(1)).alias("games"))
        # A search with a run that no name holds finds nothing.
        rarest = (
            wanted.join(sizes, "run", "left")
            .groupBy("search")
            .agg(F.min_by("run", F.struct(F.coalesce("games", F.lit(0)), "run")).alias("run"))
        )
        found = persist(rarest.join(runs, "run").select("search", "id"), work_dir(self.spark, "name_candidates"))
        names = self.names.rows(self.names.buckets_of(found))
        placed = found.join(names, "id").withColumn("position", F.expr("locate(search, name)").cast("bigint"))
        return placed.where("position > 0").select("search", "id", "position")


def search_game_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Indexes all stored names and searches for each of them: which games' names contain it, and where."""
    games = read_table(spark, tables_dir, "stored_games").select("id", "name")
    index = NameIndex(spark, f"{out_dir or work_dir(spark, 'search_game_names')}/index")
    index.write(games)
    ends = rf"\A{WHITESPACE_RUN}|{WHITESPACE_RUN}\z"
    return index.find(games.select(F.regexp_replace(F.lower("name"), ends, "").alias("search")))
