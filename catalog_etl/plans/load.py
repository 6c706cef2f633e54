"""Load jobs: flatten staged records and insert-or-ignore them into the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_etl.operators.flatten import flatten_records
from catalog_etl.operators.keys import NULL_ID, load_outcomes
from catalog_etl.schemas import STORED_COLUMNS, STORED_SCHEMA
from catalog_etl.session import FileSystem, ensure_checkpoint_dir, small_python_batches, work_dir
from catalog_etl.sinks.table import (
    ensure_table,
    load_new_sources,
    read_table as read_stored_table,
)
from catalog_etl.sources.staging import check_array_files, quarantined_files, staged_file_records
from catalog_etl.sources.tables import read_table

LOAD_ORDER = ("batch_id", "pos")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_games")


def distinct_staged(staged: DataFrame) -> DataFrame:
    """Staged rows with identical (batch_id, pos) copies counted once."""
    return staged.dropDuplicates(["batch_id", "pos"])


def flattened_staged_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record flattened into the stored table's columns, batch and position kept."""
    return flatten_records(_staged(spark, tables_dir), carry=("batch_id", "pos"))


def new_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged row a load would add per id not yet stored: its first (batch_id, pos), and how often it is staged."""
    staged = _staged(spark, tables_dir).where(F.col("id").isNotNull())
    per_id = staged.groupBy("id").agg(
        F.min(F.struct(*LOAD_ORDER)).alias("_first"), F.count(F.lit(1)).alias("n_staged")
    )
    stored = read_table(spark, tables_dir, "stored_games").select("id")
    return per_id.join(stored, "id", "left_anti").select(
        "id", F.col("_first.batch_id").alias("batch_id"), F.col("_first.pos").alias("pos"), "n_staged"
    )


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = distinct_staged(_staged(spark, tables_dir))
    return load_outcomes(staged, read_table(spark, tables_dir, "stored_games"), "id", LOAD_ORDER)


def staged_row_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct staged row's insert-or-ignore outcome; rejected rows are written to a rejects table."""
    out_dir = out_dir or work_dir(spark, "staged_row_outcomes")
    outcomes = _outcomes(spark, tables_dir)
    path = f"{out_dir}/outcomes"
    outcomes.write.parquet(path)
    written = spark.read.parquet(path)
    written.where(F.col("outcome") == NULL_ID).write.parquet(f"{out_dir}/rejects")
    return written.select("batch_id", "pos", "id", "outcome")


def load_summary_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged batch: records inserted, skipped as stored, skipped as repeats, and rejected."""
    o = _outcomes(spark, tables_dir)

    def n(outcome: str) -> F.Column:
        return F.count(F.when(F.col("outcome") == outcome, F.lit(1)))

    return o.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        n("inserted").alias("n_inserted"),
        n("already stored").alias("n_stored"),
        n("repeat").alias("n_repeat"),
        n("null id").alias("n_null_id"),
    )


def ignored_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows for stored ids whose values differ from the stored row, with the differing columns."""
    staged = distinct_staged(_staged(spark, tables_dir)).where(F.col("id").isNotNull())
    stored = read_table(spark, tables_dir, "stored_games").select(
        "id",
        *[F.col(c).alias(f"_s_{c}") for c in ("name", "datereleased", "rating", "metacritic", "playtime")],
    )
    pairs = [
        ("name", "name"),
        ("datereleased", "released"),
        ("rating", "rating"),
        ("metacritic", "metacritic"),
        ("playtime", "playtime"),
    ]
    changed = F.array(
        *[F.when(~F.col(staged_col).eqNullSafe(F.col(f"_s_{name}")), F.lit(name)) for name, staged_col in pairs]
    )
    joined = staged.join(stored, "id").withColumn("changed", F.filter(changed, lambda c: c.isNotNull()))
    return joined.where(F.size("changed") > 0).select("batch_id", "pos", "id", "changed")


# ---------------------------------------------------------------- loading


class LoadStopped(RuntimeError):
    """Raised when a load is told to stop after a number of units, to exercise restarts."""


def _unit_bounds(staged: DataFrame, unit_rows: int | None) -> list[tuple[int | None, int | None]]:
    """Contiguous batch_id ranges (lo, hi] of roughly `unit_rows` rows each, open at both ends."""
    cuts: list[int] = []
    if unit_rows and (n_units := -(-staged.count() // unit_rows)) > 1:
        shares = [i / n_units for i in range(1, n_units)]
        cuts = sorted({int(v) for v in staged.stat.approxQuantile("batch_id", shares, 0.001)})
    return list(zip([None, *cuts], [*cuts, None]))


def load_batches(
    spark: SparkSession,
    staged: DataFrame,
    stored: DataFrame,
    table_path: str,
    rejects_path: str,
    unit_rows: int | None = None,
    stop_after_units: int | None = None,
) -> DataFrame:
    """Insert-or-ignore staged batches into the table at `table_path`, in batch_id order.

    The table is created from `stored` if absent. Batches load in units of whole batches, and every
    loaded batch is recorded: a restart skips those, a second run adds nothing, and a batch that
    arrives after later ones still loads. Returns the table.
    """
    ensure_table(spark, table_path, STORED_SCHEMA, initial=stored)
    staged = distinct_staged(staged)
    for i, (lo, hi) in enumerate(_unit_bounds(staged, unit_rows)):
        if stop_after_units is not None and i >= stop_after_units:
            raise LoadStopped(f"stopped after {i} units")
        rows = staged if hi is None else staged.where(F.col("batch_id") <= hi)
        if lo is not None:
            rows = rows.where(F.col("batch_id") > lo)
        load_new_sources(
            spark, rows, table_path, STORED_SCHEMA, "batch_id", "id", LOAD_ORDER, rejects_path, flatten_records
        )
    return read_stored_table(spark, table_path, STORED_SCHEMA)


def load_staged_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every staged batch into a copy of the stored catalogue and return the table afterwards."""
    out_dir = out_dir or work_dir(spark, "load_staged_batches")
    return load_batches(
        spark,
        _staged(spark, tables_dir),
        read_table(spark, tables_dir, "stored_games"),
        f"{out_dir}/stored",
        f"{out_dir}/rejects",
    )


def reload_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stop a load after its first unit, leave a half-written unit behind, restart it, then run it again.

    The returned table equals a single clean load: committed units are skipped on restart,
    the half-written folder is hidden from readers, and the second run adds nothing.
    """
    out_dir = out_dir or work_dir(spark, "reload_after_stop")
    staged = _staged(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_games")
    table_path, rejects_path = f"{out_dir}/stored", f"{out_dir}/rejects"
    unit_rows = max(1, staged.count() // 4)
    try:
        load_batches(spark, staged, stored, table_path, rejects_path, unit_rows=unit_rows, stop_after_units=1)
    except LoadStopped:
        pass
    # A write interrupted part way leaves only a hidden attempt folder.
    partial = f"{table_path}/_attempt-interrupted"
    flatten_records(distinct_staged(staged).limit(3)).select(*STORED_COLUMNS).write.parquet(partial)
    load_batches(spark, staged, stored, table_path, rejects_path, unit_rows=unit_rows)
    before = FileSystem(spark, table_path).list_names(table_path)
    result = load_batches(spark, staged, stored, table_path, rejects_path, unit_rows=unit_rows)
    if FileSystem(spark, table_path).list_names(table_path) != before:
        raise RuntimeError("a second run of a completed load changed the table")
    return result


# ---------------------------------------------------------------- staging files


def _staging_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = read_table(spark, tables_dir, "staging_files").select("file_name", "written_at", "content")
    return check_array_files(files)


def staging_file_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records of every valid staged JSON array file, in order; invalid files go to a quarantine table."""
    out_dir = out_dir or work_dir(spark, "staging_file_records")
    checked = _staging_checked(spark, tables_dir)
    quarantined_files(checked).write.mode("append").parquet(f"{out_dir}/quarantine")
    return staged_file_records(checked)


def load_staging_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate staged JSON array files, quarantine failures, and insert-or-ignore the rest into the catalogue.

    Run again with the same output folder, it loads the files that are new; each run adds the invalid
    files that it met to the quarantine table.
    """
    out_dir = out_dir or work_dir(spark, "load_staging_files")
    ensure_checkpoint_dir(spark)
    # Validated once; the quarantine and the load both read this result.
    with small_python_batches(spark):
        checked = _staging_checked(spark, tables_dir).checkpoint()
    quarantined_files(checked).write.mode("append").parquet(f"{out_dir}/quarantine")
    records = staged_file_records(checked, carry=("written_at", "file_name"))
    table_path = f"{out_dir}/stored"
    ensure_table(spark, table_path, STORED_SCHEMA, initial=read_table(spark, tables_dir, "stored_games"))
    order = ("written_at", "file_name", "pos")
    load_new_sources(
        spark, records, table_path, STORED_SCHEMA, "file_name", "id", order, f"{out_dir}/rejects", flatten_records
    )
    return read_stored_table(spark, table_path, STORED_SCHEMA)



# DuckDB statements stating the insert-or-ignore bookkeeping over staged rows.

NEW_STORED_ROWS_SQL = """
WITH s AS (SELECT * FROM staged_games WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM stored_games))
SELECT id, arg_min(batch_id, (batch_id, pos)) AS batch_id, arg_min(pos, (batch_id, pos)) AS pos, count(*) AS n_staged
FROM s GROUP BY id
"""

STAGED_ROW_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, pos) batch_id, pos, id FROM staged_games),
f AS (SELECT id, min((batch_id, pos)) AS first FROM d
      WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM stored_games) GROUP BY id)
SELECT d.batch_id, d.pos, d.id,
       CASE WHEN d.id IS NULL THEN 'null id'
            WHEN d.id IN (SELECT id FROM stored_games) THEN 'already stored'
            WHEN (d.batch_id, d.pos) = f.first THEN 'inserted'
            ELSE 'repeat' END AS outcome
FROM d LEFT JOIN f ON d.id = f.id
"""

LOAD_SUMMARY_PER_BATCH_SQL = f"""
WITH o AS ({STAGED_ROW_OUTCOMES_SQL})
SELECT batch_id, count(*) AS n_records,
       count(*) FILTER (WHERE outcome = 'inserted') AS n_inserted,
       count(*) FILTER (WHERE outcome = 'already stored') AS n_stored,
       count(*) FILTER (WHERE outcome = 'repeat') AS n_repeat,
       count(*) FILTER (WHERE outcome = 'null id') AS n_null_id
FROM o GROUP BY batch_id
"""

IGNORED_UPDATES_SQL = """
WITH d AS (SELECT DISTINCT ON (batch_id, pos) * FROM staged_games WHERE id IS NOT NULL),
c AS (
  SELECT d.batch_id, d.pos, d.id,
    list_filter([
      CASE WHEN d.name IS DISTINCT FROM s.name THEN 'name' END,
      CASE WHEN d.released IS DISTINCT FROM s.datereleased THEN 'datereleased' END,
      CASE WHEN d.rating IS DISTINCT FROM s.rating THEN 'rating' END,
      CASE WHEN d.metacritic IS DISTINCT FROM s.metacritic THEN 'metacritic' END,
      CASE WHEN d.playtime IS DISTINCT FROM s.playtime THEN 'playtime' END], lambda x: x IS NOT NULL) AS changed
  FROM d JOIN stored_games s ON d.id = s.id)
SELECT * FROM c WHERE len(changed) > 0
"""
