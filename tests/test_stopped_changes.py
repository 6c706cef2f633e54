"""Tables in buckets stay whole when a job stops while it replaces their files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from catalog_etl.operators.numbering import number_rows
from catalog_etl.sinks.buckets import BucketedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_a_change_that_stopped_half_way_is_completed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="buckets-") + "/games"
    opened = lambda: BucketedTable(spark, path, SCHEMA, buckets=4)
    rows = lambda name: spark.createDataFrame([(i, name) for i in range(40)], SCHEMA)
    opened().overwrite(rows("old"))
    write = DataFrameWriter.parquet

    def stopping(self, to, *args, **kwargs):
        if to == path:  # the old files of every bucket are gone, the new ones not there yet
            marks = spark.createDataFrame([(None, None, b) for b in range(4)], "id long, name string, bucket int")
            write(marks.write.mode("overwrite").partitionBy("bucket"), path)
            raise RuntimeError("stopped")
        return write(self, to, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            opened().overwrite(rows("new"))
    assert spark.read.parquet(path).where("id IS NOT NULL").count() == 0
    assert sorted(map(tuple, opened().rows().collect())) == [(i, "new") for i in range(40)]

    one = opened()
    touched = one.buckets_of(rows("x").where("id = 7"))
    one.overwrite(one.rows(touched).where("id <> 7"), touched)
    assert sorted(r.id for r in opened().rows().collect()) == [i for i in range(40) if i != 7]


def test_a_new_table_is_written_once(spark, monkeypatch):
    path, written, write = tempfile.mkdtemp(prefix="buckets-") + "/games", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, to, *args, **kwargs: (written.append(to), write(self, to, *args, **kwargs))[1])
    table = BucketedTable(spark, path, SCHEMA, buckets=4)
    table.overwrite(spark.createDataFrame([(i, "new") for i in range(40)], SCHEMA))
    assert len(written) == 1
    assert sorted(map(tuple, table.rows().collect())) == [(i, "new") for i in range(40)]


def test_numbers_run_on_over_parts_and_groups(spark):
    # One group holds most rows, one has no name; places repeat across groups.
    made = [("hot", i % 50, i) for i in range(3000)] + [("b", 1, i) for i in range(5)] + [(None, 2, i) for i in range(7)]
    df = spark.createDataFrame(made, "h string, page int, pos int").repartition(6)
    got = number_rows(df, "n", ["page"], ["pos"], ["h"], parts=8).collect()
    want = []
    for group in ("hot", "b", None):
        rows = sorted((r for r in made if r[0] == group), key=lambda r: r[1:])
        want += [(*r, n) for n, r in enumerate(rows, 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert number_rows(df.limit(0), "n", ["page"], ["pos"], ["h"]).count() == 0
