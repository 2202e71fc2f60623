"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns one row per item of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.llm.centroid_clusters import cluster_vectors
from adweave.llm.exact_duplicates import exact_duplicates
from adweave.llm.language_mixture import detect_languages, fit_letter_model
from adweave.llm.line_templates import drop_recurring_lines
from adweave.llm.near_duplicates import near_duplicate_classes
from adweave.llm.packing import packed_documents
from adweave.llm.secrets import find_secrets, span_list
from adweave.llm.sketch_search import best_documents
from adweave.llm.source_mixing import mix_sources
from adweave.llm.subword_sampling import decode_ids, sample_segmentations
from adweave.llm.toxicity import fit_toxicity, held_out, toxicity_scores
from adweave.llm.vector_search import scaled_vector, top_products
from adweave.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_letter_model(documents.filter(~held_out(3, 1)))
    return detect_languages(documents, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "languages", "proportions")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~held_out(5, 0))
    machine = fit_toxicity(documents, labels)
    return (toxicity_scores(documents, machine)
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by integer inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled_vector(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, places, and a digest of the places that the patterns find."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("base", "added"))).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document's whole text, as varied input for training, and the text they decode to."""
    return decode_ids(sample_segmentations(read_table(spark, data_dir, "documents"), F.col("doc_id")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document has."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "dropped_lines")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test texts."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training mix takes whose sources have given weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector around one of eight centroids."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
