"""Prepares a text corpus for training: filter, deduplicate, mask and pack the documents, stage by stage.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage before it kept, and
returns documents again; the last one returns packed sequences.  ``run`` writes each stage's result
as Parquet under the shared work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm.line_templates import drop_recurring_lines
from adweave.llm.near_duplicates import without_near_duplicates
from adweave.llm.packing import packed_documents
from adweave.llm.secrets import mask_secrets
from adweave.llm.toxicity import fit_toxicity, held_out, toxicity_scores
from adweave.session import new_run_dir
from adweave.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled documents, doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").filter(~held_out(5, 0))
    machine = fit_toxicity(docs, labels)
    rejected = toxicity_scores(docs, machine).filter("score >= 0.5").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left without any text go."""
    cleaned = drop_recurring_lines(docs).filter("dropped_lines = 0 or trim(text) <> ''")
    return (cleaned.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_near_duplicates(docs).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_recurring_lines),
    ("near duplicates", one_of_each_class),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
