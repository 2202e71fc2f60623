"""Exact duplicates by counting quotient filters with byte verification.

Every partition builds a counting quotient filter of its texts' fingerprints: the high bits of a
fingerprint are its quotient, and each quotient keeps its remainders sorted, with a count.  Filters
merge without loss, quotient by quotient, by merging the sorted remainders.  Only texts whose
fingerprint has a count above one are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.session import ensure_checkpoint_dir

QUOTIENT_BITS = 12
FILTER_ROWS = 1_000_000


def one_blank(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def quotient_filter(fingerprints: np.ndarray) -> pa.RecordBatch:
    """One row per quotient in use: its sorted remainders and their counts."""
    values, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    shift = np.uint64(64 - QUOTIENT_BITS)
    quotient = (values >> shift).astype(np.int32)
    remainder = (values & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    begin = np.flatnonzero(np.diff(quotient, prepend=-1))
    offsets = pa.array(np.append(begin, len(values)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(quotient[begin]), pa.ListArray.from_arrays(offsets, pa.array(remainder)),
         pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))], ["quotient", "remainders", "counts"])


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy())
        size += len(held[-1])
        if size >= FILTER_ROWS:
            yield quotient_filter(np.concatenate(held))
            held, size = [], 0
    if size:
        yield quotient_filter(np.concatenate(held))


def _repeated(rows: pa.Table) -> pa.Table:
    """Merge one quotient's rows of all filters; the fingerprints counted more than once."""
    remainders, place = np.unique(rows.column("remainders").combine_chunks().flatten().to_numpy(), return_inverse=True)
    counts = np.bincount(place, rows.column("counts").combine_chunks().flatten().to_numpy())
    high = np.uint64(rows.column("quotient")[0].as_py()) << np.uint64(64 - QUOTIENT_BITS)
    found = (remainders[counts > 1].astype(np.uint64) | high).view(np.int64)
    return pa.table({"fingerprint": found})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of the ``fingerprint`` column (long) that occur more than once."""
    filters = prints.select("fingerprint").mapInArrow(_build, "quotient int, remainders array<long>, counts array<long>")
    return filters.groupBy("quotient").applyInArrow(_repeated, "fingerprint long")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are identical after every run of ASCII white space is replaced by one blank;
    null counts as empty.  Of equal texts the one with the smallest id is kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), one_blank(F.col("text").cast("string")).alias("text"))
    prints = source.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("fingerprint")).checkpoint()
    suspects = prints.join(repeated_fingerprints(prints), "fingerprint", "left_semi").select("doc_id", "text_sha256")
    groups = (source.join(suspects, "doc_id").groupBy("text")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.first("text_sha256").alias("text_sha256"))
              .filter("group_size > 1").drop("text"))
    keep = F.coalesce("keep_id", "doc_id")
    return (prints.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("doc_id") == keep).alias("kept"), "text_sha256"))
