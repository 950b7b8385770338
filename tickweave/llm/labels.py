"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The cross-validation fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled documents as ``(doc_id, text, label)``.

    ``learn`` selects the rows of ``labels`` that may be used.  The sample is
    drawn from the labels by hash order, so ``docs`` is read once, against a
    broadcast of at most ``max_rows`` ids.  Rows without an id or a label are
    left out; a repeated id counts once, with its largest label.
    """
    chosen = (labels.filter(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label")))
