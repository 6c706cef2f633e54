"""Groups of stored games that are editions, remasters or re-releases of one title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalog_etl.operators.graph import connected_components
from catalog_etl.plans.harvest import persist
from catalog_etl.session import work_dir
from catalog_etl.sources.tables import read_table

#: Words and phrases that name an edition, not a title. Longer phrases come before the words in them.
EDITION_WORDS = [
    "game of the year", "director s cut", "directors cut", "anniversary", "collector s", "collectors", "complete", "definitive",
    "deluxe", "digital", "edition", "enhanced", "extended", "gold", "goty", "hd", "legendary", "premium", "redux", "re release",
    "remake", "remaster", "remastered", "special", "standard", "ultimate", "version",
]
ROMAN_NUMBERS = {"ii": "2", "iii": "3", "iv": "4", "v": "5", "vi": "6", "vii": "7", "viii": "8", "ix": "9", "xi": "11", "xii": "12"}
#: Shorter titles must agree in every letter.
SPELLING_LETTERS = 8


def title_words(name: Column) -> Column:
    """The words of a name that make its title, lower-cased, with Roman numbers as digits.

    Text in brackets and the names of editions are left out. Of a name that is nothing else, like
    "Gold Edition", only the last word goes.
    """
    plain = lambda text: F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    whole = plain(name)
    inner = plain(F.regexp_replace(name, r"\([^)]*\)|\[[^\]]*\]", " "))
    title = F.btrim(F.regexp_replace(inner, rf"\b(?:{'|'.join(EDITION_WORDS)})\b", " "))
    words = F.split(F.when(title == "", F.regexp_replace(whole, r" (edition|version)$", "")).otherwise(title), " +")
    numbers = F.create_map(*[F.lit(part) for pair in ROMAN_NUMBERS.items() for part in pair])
    return F.transform(words, lambda word: F.coalesce(F.try_element_at(numbers, word), word))


def edition_groups(games: DataFrame) -> DataFrame:
    """(id, group_id, title, n_games) of games (id, name); a group is named after its smallest id.

    Titles belong together if their numbers agree and their letters do too, but for at most one letter
    left out of each: one wrong, missing or swapped letter. Every title meets others through its letters
    with one left out, so the work grows with the titles and not with their pairs. A game without a
    name, or with none but signs, is a group of its own.
    """
    words = games.select("id", title_words(F.col("name")).alias("words"))
    is_number = lambda word: word.rlike(r"\A\p{N}+\z")
    titled = words.select(
        "id",
        F.array_join("words", " ").alias("title"),
        F.array_join(F.filter("words", is_number), " ").alias("numbers"),
        F.array_join(F.filter("words", lambda word: ~is_number(word)), "").alias("letters"),
    )
    titled = persist(titled, work_dir(games.sparkSession, "titles"))
    named = titled.where("title <> ''")
    firsts = named.groupBy("numbers", "letters").agg(F.min("id").alias("first_id"))
    places = F.sequence(F.lit(1), F.length("letters"))
    left_out = lambda i: F.concat(F.substring("letters", 1, i - 1), F.substring("letters", i + 1, F.length("letters")))
    without_one = F.transform(places, left_out)
    spellings = F.when(F.length("letters") >= SPELLING_LETTERS, F.concat(F.array("letters"), without_one)).otherwise(F.array("letters"))
    met = firsts.select("first_id", "numbers", F.explode(F.array_distinct(spellings)).alias("spelling"))
    same = F.min("first_id").over(Window.partitionBy("numbers", "spelling"))
    links = met.select("first_id", same.alias("other_id")).where("first_id <> other_id").distinct()
    groups = connected_components(links, "first_id", "other_id").select(F.col("id").alias("first_id"), "group_id")
    grouped = (
        titled.join(firsts, ["numbers", "letters"], "left")
        .withColumn("first_id", F.when(F.col("title") != "", F.col("first_id")))
        .join(groups, "first_id", "left")
        .select("id", F.coalesce("group_id", "first_id", "id").alias("group_id"), "title")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_games"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "title", "n_games")


def group_game_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored game with the group of editions it belongs to."""
    return edition_groups(read_table(spark, tables_dir, "stored_games"))
