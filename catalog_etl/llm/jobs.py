"""Jobs over the text corpus: each reads its tables from a folder and applies one operator to all rows.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names, unless
a job is given another; every executor must be able to read it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.llm.decontamination import contaminated_documents
from catalog_etl.llm.packing import pack_documents
from catalog_etl.llm.page_text import extract_main_text
from catalog_etl.llm.personal_data import personal_data_report
from catalog_etl.llm.piece_counts import count_pieces
from catalog_etl.llm.quality import MEASURES, judged
from catalog_etl.llm.sharding import shard_documents
from catalog_etl.llm.simhash import near_duplicates
from catalog_etl.llm.token_files import token_file_digests
from catalog_etl.llm.toxicity import score_toxicity
from catalog_etl.llm.url_filter import UrlRule, filter_urls
from catalog_etl.sources.tables import read_table

URL_RULES = (
    UrlRule.parse("block", "net/"),
    UrlRule.parse("allow", "example.net/en/"),
    UrlRule.parse("block", "example.com/de/"),
    UrlRule.parse("allow", "org/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds 4096."""
    documents = read_table(spark, tables_dir, "documents")
    return count_pieces(documents, tokenizer_file("piece_bpe_32k.model", tokenizers), limit=4096)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents to token files and returns what reading them back gives."""
    return token_file_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return near_duplicates(documents, shingle=3, budget=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of each toxicity category and the verdict."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    rows = judged(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return rows.select("row.doc_id", *MEASURES, "base_failed", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's address is allowed, by the rules or by what they teach about the others."""
    return filter_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
