"""The stages of the corpus pipeline on small made-up documents."""

import os
import re

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, documents, prose, scratch):
    """Writes the two tables that the pipeline reads: folder(documents, labels)."""
    def make(rows, labels=()):
        documents(rows).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch
    return make


def test_without_labels_no_document_is_rejected(spark, folder, prose):
    data = folder([(i, prose(i, 60)) for i in range(12)] + [(20, None), (21, "")])
    docs = spark.read.parquet(f"{data}/documents.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, data).count() == 14


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_and_clean_documents(spark, folder, prose, stage):
    rows = [(i, prose(i, 80).replace("\n", " ")) for i in range(10)] + [(20, None), (21, ""), (21, ""), (22, " \n\n")]
    data = folder(rows)
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = stage(spark, docs, data)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect() if r.doc_id < 20} == dict(rows[:10])
    assert stage(spark, docs.limit(0), data).count() == 0


def test_whole_run(spark, folder, prose):
    """Made-up secret and boilerplate; documents 1 and 2 are copies."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizer files")
    line = "All of this may be printed freely by anyone at any time."
    rows = [(1, prose(1, 90)), (2, prose(1, 90)), (3, f"{line}\n{prose(3, 90)}"), (4, f"{line}\n{prose(4, 90)}\npassword = Zx81kQpv93LmT0aa"), (5, None)]
    data = folder(rows)
    assert {r.doc_id for r in corpus_pipeline.run(spark, data).collect()} - {5} == {1, 3, 4}
    assert re.fullmatch(r"[a-z ]+", " ".join(name for name, _ in corpus_pipeline.STAGES))
