"""Staged JSON array files: validate each file whole, return its records in order, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.functions.jsonbody import array_element_texts, fields_have_their_types
from catalog_etl.schemas import CORRUPT_COLUMN, RAW_RECORD_COLUMNS, RAW_RECORD_PARSE_SCHEMA
from catalog_etl.session import ensure_checkpoint_dir, small_python_batches

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, content) for files under `path`, each read whole by one task."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("content")
    )


def check_array_files(files: DataFrame) -> DataFrame:
    """Per file: the parsed records (`records`) when the whole file is valid, else a `reason`.

    A file is valid when its content is one JSON array whose elements are objects whose fields
    fit the raw record types. `[]` is valid and holds no records.
    """
    parsed = F.transform(F.col("_elements"), lambda e: F.from_json(e, RAW_RECORD_PARSE_SCHEMA, _PARSE_OPTIONS))
    first_bad = F.array_position(
        F.zip_with(
            F.col("_parsed"),
            F.col("_values"),
            lambda r, value: F.coalesce(
                r.isNull()
                | r.getField(CORRUPT_COLUMN).isNotNull()
                | ~F.schema_of_variant(value).startswith("OBJECT")
                | ~fields_have_their_types(value),
                F.lit(True),
            ),
        ),
        F.lit(True),
    )
    checked = (
        files.withColumn("_is_array", F.coalesce(F.col("content").rlike(r"^[ \t\r\n]*\["), F.lit(False)))
        .withColumn("_elements", array_element_texts(F.col("content")))
        .withColumn("_values", F.transform("_elements", lambda e: F.try_parse_json(e)))
        .withColumn("_parsed", parsed)
        .withColumn("_first_bad", first_bad)
    )
    reason = (
        F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.lit("empty file"))
        .when(~F.col("_is_array"), F.lit("not a JSON array"))
        .when(F.col("_elements").isNull(), F.lit("malformed JSON"))
        .when(F.col("_first_bad") > 0, F.concat(F.lit("record "), F.col("_first_bad").cast("string"), F.lit(" does not fit the schema")))
    )
    return checked.select("*", reason.alias("reason")).drop("_is_array", "_elements", "_values", "_first_bad")


def staged_file_records(checked: DataFrame, carry: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """One row per record of each valid file, with its 1-based position; missing keys are null."""
    good = checked.where(F.col("reason").isNull())
    exploded = good.select(*carry, F.posexplode("_parsed").alias("_pos", "_r"))
    return exploded.select(
        *carry, (F.col("_pos") + 1).cast("int").alias("pos"), *[F.col(f"_r.{c}").alias(c) for c in RAW_RECORD_COLUMNS]
    )


def quarantined_files(checked: DataFrame) -> DataFrame:
    """(file_name, reason) for every file that loads nothing because it failed validation."""
    return checked.where(F.col("reason").isNotNull()).select("file_name", "reason")


class StagingFileError(ValueError):
    """Raised when a staged array file cannot be read whole with the raw record schema."""


def json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Records of the JSON array files under `path`, in file and position order.

    Any missing, empty, malformed or mistyped file fails the scan before anything is written;
    '[]' gives no rows.
    """
    ensure_checkpoint_dir(spark)
    with small_python_batches(spark):
        checked = check_array_files(read_array_files(spark, path)).checkpoint()
    bad = quarantined_files(checked).limit(1).collect()
    if bad:
        raise StagingFileError(f"{bad[0].file_name}: {bad[0].reason}")
    return staged_file_records(checked)
