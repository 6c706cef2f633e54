"""Turns raw documents into packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go, one document of each
group of near copies stays, documents with benchmark passages go, personal data is masked in the
texts, and what is left is packed. Between stages the documents are written to the shared work
folder, so a stage never repeats the work of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.llm.decontamination import with_benchmark_matches
from catalog_etl.llm.jobs import tokenizer_file
from catalog_etl.llm.packing import pack_documents
from catalog_etl.llm.personal_data import find_personal_data, redacted
from catalog_etl.llm.quality import judged
from catalog_etl.llm.simhash import near_duplicates
from catalog_etl.llm.tables import written
from catalog_etl.sources.tables import read_table


def quoted(docs: DataFrame) -> list[str]:
    """The column names as expressions, so that dots in them are no paths."""
    return [f"`{name}`" for name in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs, quoted(docs)).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any of them if ids repeat."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("at"))
    rows = written(docs.select(F.struct(*quoted(docs)).alias("row"), order.alias("order")), "ordered")
    found = near_duplicates(rows.select("order", "row.text"), shingle=3, budget=2, key="order")
    kept = found.where(F.col("order") == F.col("component_id")).select(F.col("order")["at"].alias("at"))
    return rows.withColumn("at", F.col("order")["at"]).join(kept, "at", "left_semi").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    # Plain names on the way: tables pass through Python only if no column name has a dot.
    names = [f"_{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    found = with_benchmark_matches(docs.toDF(*names), read_table(spark, sf_dir, "benchmark"), text=text, name="matches")
    return found.where(F.size("matches") == 0).drop("matches").toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = find_personal_data(docs, quoted(docs))
    text = redacted(F.col("row.text"), F.col("spans"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' pieces in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
