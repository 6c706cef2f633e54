"""Each stage of the corpus pipeline on small made-up documents with extra columns of awkward names."""

from __future__ import annotations

import random
from functools import partial

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, `a.b` int, row int, `odd name` string, benchmark_matches int"
WORDS = "river stone light walk table green open window paper slow north garden music early winter bread".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a made-up benchmark, and the passage it holds."""
    folder = tmp_path_factory.mktemp("tables")
    passage = " ".join(random.Random(1).choices(WORDS, k=40))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), passage


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 2 else "host", i, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"{a}{b}" for a in WORDS for b in WORDS], k=n))


def test_stages_keep_the_right_documents_and_all_columns(spark, tables):
    folder, passage = tables
    good, copy, leak, private = prose(1), prose(1), f"{prose(2)} {passage}", f"{prose(3)} write to someone@example.org"
    docs = documents(spark, [good, copy, leak, private, "too short", "", None])
    want = [{0, 1, 2, 3}, {0, 2, 3}, {0, 3}, {0, 3}]
    for (_, stage), kept in zip(pipeline.STAGES[:4], want):
        docs = pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.schema.simpleString() == documents(spark, []).schema.simpleString()
        assert {r["doc_id"] for r in docs.collect()} == kept
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[0] == good and "@" not in texts[3] and texts[3].startswith(prose(3))
    assert {r["doc_id"] for r in pipeline.pack(spark, docs, folder).collect()} == {0, 3}


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stage_of_no_documents(spark, tables, stage):
    assert stage(spark, documents(spark, []), tables[0]).count() == 0


def test_masking_learns_from_every_document(spark, monkeypatch):
    # Made-up phone and order numbers far more than the weight that they share.
    local = [f"{200 + i}-555-{1000 + 7 * i}" for i in range(300)]
    texts = [t for n in local for t in (f"please call +1 {n} soon", f"your order no {n} left")] + ["please call 212-555-0147 soon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(pipeline, "find_personal_data", partial(pipeline.find_personal_data, most=8))
    masked = {r["doc_id"]: r["text"] for r in pipeline.mask_personal_data(spark, docs, "").collect()}
    assert len(masked) == len(texts) and masked[len(texts) - 1] == "please call [PHONE] soon"
    assert all(masked[2 * i] == "please call [PHONE] soon" and masked[2 * i + 1] == texts[2 * i + 1] for i in range(300))
