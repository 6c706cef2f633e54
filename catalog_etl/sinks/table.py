"""The stored catalogue as a Parquet table with insert-or-ignore semantics.

Each load appends one folder, written under a hidden name and renamed into place once complete,
so a load that stops part way leaves nothing visible and a rerun starts clean. Readers skip
hidden folders (names starting with '_'). A ledger of committed units makes reruns skip work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_etl.operators.keys import first_per_key, new_keys
from catalog_etl.session import FileSystem, small_python_batches

UNIT_COLUMN = "load_unit"
BASE_UNIT = "base"


def _unit_path(table_path: str, unit: str) -> str:
    return f"{table_path}/{UNIT_COLUMN}={unit}"


def ensure_table(spark: SparkSession, table_path: str, schema: T.StructType, initial: DataFrame | None = None) -> bool:
    """Create the table if it is absent (optionally seeded with `initial`); leave an existing one alone.

    Returns True when the table was created by this call.
    """
    fs = FileSystem(spark, table_path)
    if fs.exists(_unit_path(table_path, BASE_UNIT)):
        return False
    seed = initial if initial is not None else spark.createDataFrame([], schema)
    commit_unit(spark, seed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), table_path, BASE_UNIT)
    return True


def commit_unit(spark: SparkSession, rows: DataFrame, table_path: str, unit: str) -> bool:
    """Write `rows` as one load unit, all or nothing. Returns False if the unit was already committed."""
    fs = FileSystem(spark, table_path)
    final = _unit_path(table_path, unit)
    if fs.exists(final):
        return False
    attempt = f"{table_path}/_attempt-{unit}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(attempt)
    if not fs.rename(attempt, final):
        raise RuntimeError(f"could not commit load unit {unit} of {table_path}")
    return True


def committed_units(spark: SparkSession, table_path: str) -> list[str]:
    prefix = f"{UNIT_COLUMN}="
    return [n[len(prefix) :] for n in FileSystem(spark, table_path).list_names(table_path) if n.startswith(prefix)]


def read_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of the table, in the table's column order."""
    df = (
        spark.read.option("basePath", table_path)
        .schema(T.StructType(list(schema.fields) + [T.StructField(UNIT_COLUMN, T.StringType())]))
        .parquet(table_path)
    )
    return df.select(*[f.name for f in schema.fields])


def insert_or_ignore(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    schema: T.StructType,
    unit: str,
    key: str = "id",
    order_by: tuple[str, ...] = ("seq",),
    rejects_path: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Add the first row of each key not yet stored; never update a stored row.

    Rows with a null key go to the rejects table. `finish` shapes the kept rows into table rows
    (for example flattening and cleaning), so discarded rows skip that work. Loading the same
    unit twice changes nothing. Returns True when this call committed the unit.
    """
    if unit in committed_units(spark, table_path):
        return False
    if rejects_path is not None:
        rejected = batch.where(F.col(key).isNull())
        commit_unit(spark, rejected, rejects_path, unit)
    candidates = first_per_key(batch.where(F.col(key).isNotNull()), key, order_by)
    stored = read_table(spark, table_path, schema)
    fresh = new_keys(candidates, stored, key)
    if finish is not None:
        fresh = finish(fresh)
    with small_python_batches(spark):
        return commit_unit(spark, fresh.select(*[f.name for f in schema.fields]), table_path, unit)


def load_new_sources(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    schema: T.StructType,
    source: str,
    key: str,
    order_by: tuple[str, ...],
    rejects_path: str,
    finish: Callable[[DataFrame], DataFrame],
) -> bool:
    """Insert-or-ignore the rows of sources (batches, files, harvests) that no earlier load took in.

    The column `source` names each row's source. Loaded sources are recorded beside the table one by
    one, so those that arrive late or out of order still load, and loading all of them again changes
    nothing. Returns True when there was something new.
    """
    loaded_path = f"{table_path}-loaded-{source}"
    if committed_units(spark, loaded_path):
        loaded = read_table(spark, loaded_path, batch.select(source).schema)
        batch = batch.join(loaded, source, "left_anti")
    sources = batch.select(source).distinct()
    n, mark = sources.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(source))).first()
    if not n:
        return False
    # The name depends on the sources alone: a load that stopped before it recorded them finds its own unit again.
    unit = f"{source}-{n}-{mark % (1 << 64):016x}"
    insert_or_ignore(spark, batch, table_path, schema, unit, key, order_by, rejects_path, finish)
    commit_unit(spark, sources, loaded_path, unit)
    return True
