"""Feature jobs: multi-valued detection, vocabularies, frequencies, encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweave.operators import features as fe
from adweave.plans.common import TRAIN_BEFORE, before, from_day, impressions, out_dir, weights
from adweave.sinks.tables import write_parquet
from adweave.sources.tables import FEATURE_COLUMNS


def multi_valued_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.multi_valued_columns(impressions(spark, data_dir))


def column_vocabularies(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Vocabularies of all feature columns, saved as a table for later encoding runs."""
    imp = impressions(spark, data_dir)
    root = out_dir(spark, "column_vocabularies", output)
    write_parquet(fe.column_vocabularies(imp, fe.detect_multi_columns(imp)), f"{root}/vocabularies")
    return spark.read.parquet(f"{root}/vocabularies")


def merge_saved_vocabularies(spark: SparkSession, saved_path: str, new_rows: DataFrame,
                             multi_columns, output: str) -> DataFrame:
    """Extend saved vocabularies with the words of new rows; the merged table is written anew."""
    saved = spark.read.parquet(saved_path)
    new_words = fe.column_words(new_rows, multi_columns, keep=())
    write_parquet(fe.merge_vocabularies(saved, new_words), output)
    return spark.read.parquet(output)


def feature_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_frequencies(impressions(spark, data_dir))


def frequency_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = impressions(spark, data_dir)
    multi = set(fe.detect_multi_columns(imp))
    return fe.frequency_index(imp, [c for c in FEATURE_COLUMNS if c not in multi])


def ensure_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint into the session's checkpoint folder (set only when unset)."""
    from adweave.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


class Encoding:
    """Vocabularies, offsets and the global index of one training set."""

    def __init__(self, train_rows: DataFrame, multi_columns, materialize: bool = True):
        self.multi = multi_columns
        vocab = fe.column_vocabularies(train_rows, multi_columns)
        # The vocabulary feeds every later step; a reliable checkpoint (written to
        # the session's checkpoint folder) computes it once and cuts its lineage.
        self.vocab = ensure_checkpoint(vocab) if materialize else vocab
        self.offsets = fe.feature_offsets(self.vocab)
        self.index = fe.global_vocabulary(self.vocab, self.offsets)
        if materialize:
            self.index = ensure_checkpoint(self.index)

    def size(self) -> int:
        return fe.vector_size(self.offsets)


def feature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = impressions(spark, data_dir)
    return Encoding(imp, fe.detect_multi_columns(imp)).offsets


def sparse_feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = impressions(spark, data_dir)
    enc = Encoding(imp, fe.detect_multi_columns(imp))
    return fe.sparse_encoding(imp, enc.index, enc.multi)


def labelled_feature_vectors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Training rows (label, sorted feature indices), written as a table."""
    imp = impressions(spark, data_dir)
    enc = Encoding(imp, fe.detect_multi_columns(imp))
    labels = weights(spark, data_dir).selectExpr("cid", "1 as label")
    vectors = fe.labelled_vectors(imp, fe.sparse_encoding(imp, enc.index, enc.multi), labels, enc.size())
    root = out_dir(spark, "labelled_feature_vectors", output)
    write_parquet(vectors, f"{root}/vectors")
    return spark.read.parquet(f"{root}/vectors")


def unseen_value_encoding(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    imp = impressions(spark, data_dir)
    enc = Encoding(before(imp, train_before), fe.detect_multi_columns(imp))
    return fe.unseen_encoding(from_day(imp, train_before), enc.index, enc.multi)


